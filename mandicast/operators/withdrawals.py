"""Detect the changes a load made to the current trade and weather records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from mandicast.feeds import TRADES, WEATHER
from mandicast.operators.frames import union_batches

RECORD_KEY = ("feed", "state_name", "apmc", "commodity", "lat", "lon", "record_date")

_OUTPUT_COLUMNS = ("version", "modal_price", "temperature_2m_mean")


def get_current_records(trades: DataFrame, weather: DataFrame) -> DataFrame:
    """Union the latest bronze rows of both feeds with a common ``key`` struct.

    Weather rows without coordinates have no key and are dropped.
    """
    records = union_batches(
        [
            trades.selectExpr(
                f"'{TRADES.name}' AS feed",
                "state_name",
                "apmc",
                "commodity",
                "reported_date AS record_date",
                "fetch_id",
                "version",
                "modal_price",
            ),
            weather.dropna(subset=["lat", "lon"]).selectExpr(
                f"'{WEATHER.name}' AS feed",
                "lat",
                "lon",
                "date_utc AS record_date",
                "fetch_id",
                "version",
                "temperature_2m_mean",
            ),
        ]
    )
    # Null struct fields compare as equal, which makes the join key null-safe.
    return records.select(
        struct(*RECORD_KEY).alias("key"), "fetch_id", *_OUTPUT_COLUMNS
    )


def diff_records(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two ``get_current_records`` snapshots, returning each key's change type and old and new fetch IDs."""
    old_id = col("old_source_id")
    new_id = col("fetch_id")
    change_type = (
        when(new_id.isNull(), "withdrawn")
        .when(old_id.isNull(), "inserted")
        .when(old_id == new_id, "kept")
        .otherwise("replaced")
    )
    joined = before.selectExpr("key", "fetch_id AS old_source_id").join(
        after, "key", "full"
    )
    return joined.select(
        "key.*",
        change_type.alias("change_type"),
        old_id,
        new_id.alias("new_source_id"),
        *_OUTPUT_COLUMNS,
    )
