"""DuckDB SQL equivalents of the exact audit jobs, run with their default arguments."""

from mandicast.plans import terms_sql as sql
from mandicast.plans.history_sql import LATEST_PRICES, TYPED_PRICES, WEATHER_READINGS
from mandicast.plans.markets_sql import KEYED_MARKETS
from mandicast.plans.silver_sql import FUTURES_PRICES, MODAL_PRICES, TRADE_PRICES

_PRICE_KEY = "state_name, district_name, market_name, commodity_name, variety, grade, reported_date"

STATE_COVERAGE = f"""
SELECT {sql.state_key("state_name")} AS state_key, count(*) FILTER (is_trade) AS trade_rows,
    count(*) FILTER (NOT is_trade) AS price_rows, trade_rows - price_rows AS diff
FROM (
    SELECT state_name, true AS is_trade FROM trade_reports
    UNION ALL SELECT state_name, false FROM price_reports
)
GROUP BY 1
"""

FUTURES_SYMBOLS = f"""
SELECT ticker_symbol, row_number() OVER (ORDER BY ticker_symbol) AS sort_no
FROM (SELECT DISTINCT upper({sql.trim("q.ticker_symbol")}) AS ticker_symbol FROM futures_quotes q)
WHERE ticker_symbol IS NOT NULL
"""

SOURCE_AGREEMENT = f"""
WITH modal AS ({MODAL_PRICES}),
pairs AS (
    SELECT modal.*, 'trades' AS price_source, other.price_value / modal.price_value AS ratio
    FROM modal JOIN ({TRADE_PRICES}) other USING (market_id, crop_id, date_utc)
    UNION ALL
    SELECT modal.*, 'futures', other.price_value / modal.price_value
    FROM modal JOIN ({FUTURES_PRICES}) other USING (crop_id, date_utc)
)
SELECT crop_id, date_trunc('month', date_utc)::DATE AS month_start, price_source,
    count(*) AS n_pairs, count(DISTINCT market_id) AS n_markets, median(ratio) AS median_ratio,
    avg(abs(ratio - 1)) AS mean_abs_gap
FROM pairs GROUP BY ALL
"""

EXTREME_PRICES = f"""
SELECT *, modal_price / median_price AS ratio FROM (
    SELECT report_id, {_PRICE_KEY}, modal_price, median(modal_price) OVER (
        PARTITION BY {sql.place_key("commodity_name")}, last_day(reported_date)
    ) AS median_price
    FROM ({LATEST_PRICES}) WHERE modal_price > 0
)
WHERE ratio >= 4 OR ratio <= 0.25
"""


def _repeats(check_name: str, relation: str, key_columns: str) -> str:
    return f"SELECT '{check_name}', count(*), count(*) - count(DISTINCT row({key_columns})) FROM {relation}"


_FUTURES_KEY = "ticker_symbol, contract_type, expiry_date, trade_date"

CONSTRAINT_TOTALS = f"""
WITH typed AS (SELECT *, {sql.IDENTITY_KEYS} FROM ({TYPED_PRICES})), master AS ({KEYED_MARKETS})
SELECT 'price_date_not_null' AS check_name, count(*) AS rows_checked,
    count(*) - count({sql.price_date("reported_date")}) AS violations
FROM price_reports
UNION ALL
SELECT 'price_market_known', count(*), count(*) - count(known)
FROM typed LEFT JOIN (SELECT DISTINCT state_key, district_key, market_key, 1 AS known FROM master)
    USING (state_key, district_key, market_key)
UNION ALL {_repeats("market_id_unique", "master", "market_id")}
UNION ALL {_repeats("market_identity_unique", "master", "state_key, district_key, market_key")}
UNION ALL {_repeats("price_key_unique", "typed", _PRICE_KEY)}
UNION ALL {_repeats("weather_key_unique", f"({WEATHER_READINGS})", "lat, lon, date_utc")}
UNION ALL {_repeats("futures_key_unique", "futures_quotes", _FUTURES_KEY)}
"""
