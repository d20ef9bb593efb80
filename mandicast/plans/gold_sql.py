"""DuckDB SQL equivalents of the gold jobs, run with their default arguments."""

from mandicast.defaults import FEATURE_VERSION, LAST_GOLD_BUILD
from mandicast.operators.features import LABEL, WEATHER_FEATURES
from mandicast.plans import terms_sql as sql
from mandicast.plans.silver_sql import FILLED_PRICES, MODAL_PRICES, SILVER_WEATHER


def _build_labels_query(prices_query: str) -> str:
    return f"""
    WITH daily AS ({prices_query})
    SELECT today.market_id, today.crop_id, today.date_utc, today.price_value AS price_t,
        later.price_value AS price_t7, later.price_value / today.price_value - 1 AS {LABEL}
    FROM daily today LEFT JOIN daily later ON later.market_id = today.market_id
        AND later.crop_id = today.crop_id AND later.date_utc = today.date_utc + 7"""


PRICE_LABELS = _build_labels_query(MODAL_PRICES)

MARKET_WEATHER_FEATURES = f"""
WITH silver AS ({SILVER_WEATHER}),
recent AS (
    SELECT today.market_id, today.date_utc, today.percent_imputed, past.precip_mm AS rain,
        past.temperature_2m_mean AS warmth, today.date_utc - past.date_utc AS age
    FROM silver today JOIN silver past ON past.market_id = today.market_id
        AND past.date_utc BETWEEN today.date_utc - 29 AND today.date_utc
),
rolled AS (
    SELECT market_id, date_utc, max(warmth) FILTER (age = 1) AS temp_lag_1,
        max(warmth) FILTER (age = 7) AS temp_lag_7, sum(rain) FILTER (age < 7) AS precip_cum_7,
        avg(warmth) AS temp_roll_30, stddev_samp(warmth) AS temp_std_30, percent_imputed
    FROM recent GROUP BY ALL
)
SELECT rolled.* EXCLUDE (percent_imputed), (rolled.date_utc - wet.date_utc)::INT AS days_since_rain,
    rolled.percent_imputed
FROM rolled ASOF LEFT JOIN (SELECT market_id, date_utc FROM silver WHERE precip_mm > 0) wet
    ON wet.market_id = rolled.market_id AND rolled.date_utc >= wet.date_utc
"""

GOLD_FEATURES = f"""
SELECT market_id, crop_id, date_utc,
    left(sha256(concat_ws('|', '{FEATURE_VERSION}', market_id, crop_id, date_utc)), 32) AS feature_id,
    '{FEATURE_VERSION}' AS feature_version, {", ".join(WEATHER_FEATURES)},
    dayofyear(date_utc)::INT AS day_of_year, sin(2 * pi() * day_of_year / 365.25) AS doy_sin,
    cos(2 * pi() * day_of_year / 365.25) AS doy_cos, price_t, {LABEL}
FROM ({_build_labels_query(FILLED_PRICES)}) LEFT JOIN ({MARKET_WEATHER_FEATURES}) USING (market_id, date_utc)
"""

TIME_SPLIT = f"""
SELECT market_id, crop_id, date_utc, age_days,
    CASE WHEN age_days < 30 THEN 'test' WHEN age_days < 90 THEN 'validation' ELSE 'train' END AS split,
    {LABEL} IS NOT NULL AND age_days NOT BETWEEN 30 AND 36 AND age_days NOT BETWEEN 90 AND 96 AS usable
FROM (SELECT *, (max(date_utc) OVER () - date_utc)::INT AS age_days FROM ({_build_labels_query(FILLED_PRICES)}))
"""

_FEEDS = ("price_reports", "trade_reports", "weather_readings")
_BEFORE_LAST_BUILD = (
    f"{sql.to_utc('landed_at')} < TIMESTAMP '{LAST_GOLD_BUILD:%Y-%m-%d %H:%M:%S}'"
)
_DIFFERS = "abs(stale.# - fresh.#) > 0.000001 OR (stale.# IS NULL) <> (fresh.# IS NULL)"

SNAPSHOT_CHANGES = f"""
WITH {sql.expand_template(f"early_# AS (SELECT * FROM # WHERE {_BEFORE_LAST_BUILD})", _FEEDS)},
stale AS (WITH {sql.expand_template("# AS (SELECT * FROM early_#)", _FEEDS)} SELECT * FROM ({GOLD_FEATURES})),
fresh AS ({GOLD_FEATURES})
SELECT market_id, crop_id, date_utc,
    CASE WHEN stale.price_t IS NULL THEN 'inserted' WHEN fresh.price_t IS NULL THEN 'deleted'
        ELSE 'updated' END AS change_type,
    stale.price_t AS old_price, fresh.price_t AS new_price,
    stale.{LABEL} AS old_target, fresh.{LABEL} AS new_target
FROM stale FULL JOIN fresh USING (market_id, crop_id, date_utc)
WHERE {sql.expand_template(_DIFFERS, (*WEATHER_FEATURES, "price_t", LABEL), " OR ")}
"""
