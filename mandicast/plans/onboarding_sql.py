"""DuckDB SQL equivalent of the onboarding job, run with an empty output directory."""

from mandicast.operators.features import LABEL
from mandicast.plans.gold_sql import GOLD_FEATURES
from mandicast.plans.markets_sql import MERGED_MASTER
from mandicast.plans.silver_sql import SILVER_PRICES, SILVER_WEATHER

_ROW_COUNTS_PER_MARKET = f"""
SELECT * FROM (SELECT market_id, count(*) AS price_rows FROM ({SILVER_PRICES}) WHERE price_type = 'modal' GROUP BY 1)
FULL JOIN (SELECT market_id, count(*) AS weather_rows FROM ({SILVER_WEATHER}) GROUP BY 1) USING (market_id)
FULL JOIN (
    SELECT market_id, count(*) AS gold_rows, count({LABEL} + temp_roll_30) AS ready_rows
    FROM ({GOLD_FEATURES})
    GROUP BY 1
) USING (market_id)
"""
_BEFORE_AFTER_COUNTS = ", ".join(
    f"coalesce({side}.{name}, 0) AS {side}_{name}"
    for name in ("price_rows", "weather_rows", "gold_rows", "ready_rows")
    for side in ("old", "new")
)

MARKET_ROW_COUNT_CHANGES = f"""
WITH grown AS MATERIALIZED ({MERGED_MASTER})
SELECT state_key, district_key, market_key, action, {_BEFORE_AFTER_COUNTS}
FROM grown
LEFT JOIN ({_ROW_COUNTS_PER_MARKET}) AS old ON old.market_id = grown.kept_market_id
LEFT JOIN (
    WITH markets AS (
        SELECT market_id, state_key AS state_name, district_key AS district_name, market_key AS market_name, lat, lon
        FROM grown
    )
    {_ROW_COUNTS_PER_MARKET}
) AS new ON new.market_id = grown.market_id
"""
