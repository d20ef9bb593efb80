"""Default dates and versions. Each job exposes the ones it uses as arguments.

Results never depend on the wall clock, so runs are reproducible.
"""

from datetime import UTC, date, datetime

TODAY = date(2025, 10, 31)
NOW = datetime(2025, 10, 31, 12, tzinfo=UTC)

# Periods covered by the download planners.
BACKFILL_START = date(2025, 10, 1)
ARCHIVE_YEARS = (2024, 2025)

# Date bounds for range reads.
RANGE_START = date(2025, 8, 1)
RANGE_END = date(2025, 8, 31)

# Last run time of each incremental job. Data that landed earlier belongs to its previous load.
LAST_LOAD = datetime(2025, 7, 1, tzinfo=UTC)
LAST_GOLD_BUILD = datetime(2025, 10, 1, tzinfo=UTC)
LAST_ARCHIVE_LOAD = datetime(2025, 10, 15, tzinfo=UTC)
LAST_PARSE = datetime(2025, 10, 25, tzinfo=UTC)

# Timestamps of previous scheduled runs.
PAST_RUNS = (datetime(2025, 10, 1, tzinfo=UTC), datetime(2025, 10, 31, tzinfo=UTC))

# Dates whose predictions are stored and evaluated against actuals.
SCORING_DAYS = (date(2025, 10, 13), date(2025, 10, 20), date(2025, 10, 27))

# Payload limit that keeps the registry small, at the cost of reading larger files from the volume.
SMALL_PAYLOAD_LIMIT_BYTES = 4_000

CLEANING_VERSION = "v1"
FEATURE_VERSION = "v1"
MODEL_VERSION = "v1"
SCHEMA_VERSION = "v1"
