"""DuckDB reference queries for the silver jobs."""

from mandicast.operators.weather import PLAUSIBLE_RANGES, SILVER_MEASURES
from mandicast.plans import terms_sql as sql
from mandicast.plans.history_sql import LATEST_PRICES, LATEST_TRADES, LATEST_WEATHER
from mandicast.plans.markets_sql import KEYED_MARKETS, NEAREST_MARKETS

SILVER_PRICES = f"""
WITH ids AS (
    SELECT state_key, district_key, market_key, min(market_id) AS market_id
    FROM ({KEYED_MARKETS}) GROUP BY ALL
),
pools AS (
    SELECT market_id, {sql.place_key("commodity_name")} AS crop_id, reported_date AS date_utc,
        [
            median(modal_price) FILTER (modal_price > 0), min(min_price) FILTER (min_price > 0),
            max(max_price) FILTER (max_price > 0), sum(arrivals) FILTER (arrivals >= 0)
        ] AS amounts,
        max(landed_at) AS source_ts
    FROM (SELECT *, {sql.IDENTITY_KEYS} FROM ({LATEST_PRICES}))
    JOIN ids USING (state_key, district_key, market_key)
    GROUP BY 1, 2, 3
)
SELECT * FROM (
    SELECT market_id, crop_id, date_utc, unnest(['modal', 'min', 'max', 'arrival']) AS price_type,
        unnest(amounts) AS price_value, 'quintal' AS price_unit, source_ts
    FROM pools
)
WHERE price_value IS NOT NULL
"""

MODAL_PRICES = f"""
SELECT market_id, crop_id, date_utc, price_value FROM ({SILVER_PRICES}) WHERE price_type = 'modal'
"""

TRADE_PRICES = f"""
WITH yards AS (
    SELECT state_key, market_key, min(market_id) AS market_id FROM ({KEYED_MARKETS})
    GROUP BY state_key, market_key HAVING count(DISTINCT district_key) = 1
),
trades AS (
    SELECT {sql.state_key("state_name")} AS state_key,
        coalesce({sql.place_key("apmc")}, '') AS market_key, {sql.place_key("commodity")} AS crop_id,
        reported_date AS date_utc, {sql.price_per_quintal("modal_price", "commodity_uom")} AS price
    FROM ({LATEST_TRADES})
)
SELECT market_id, crop_id, date_utc, median(price) AS price_value, count(*) AS n_trades
FROM trades JOIN yards USING (state_key, market_key) WHERE price > 0 AND crop_id <> '' GROUP BY ALL
"""

FUTURES_PRICES = f"""
SELECT crop_id, date_utc, median(price) AS price_value
FROM (
    SELECT {sql.place_key("crop_name")} AS crop_id, trade_date AS date_utc,
        {sql.price_per_quintal(sql.finite_or_null("price_value"), "price_unit")} AS price
    FROM (SELECT DISTINCT * FROM futures_quotes WHERE contract_type = 'FUT')
)
WHERE price > 0 AND crop_id IS NOT NULL AND date_utc IS NOT NULL GROUP BY ALL
"""

FILLED_PRICES = f"""
WITH spot AS (
    SELECT *, 'prices' AS price_source FROM ({MODAL_PRICES})
    UNION ALL SELECT * EXCLUDE (n_trades), 'trades' FROM ({TRADE_PRICES})
),
spans AS (
    SELECT market_id, crop_id, min(date_utc) AS first_day, max(date_utc) AS last_day
    FROM spot GROUP BY ALL
)
SELECT * FROM (
    SELECT * FROM spot
    UNION ALL
    SELECT market_id, crop_id, date_utc, price_value, 'futures'
    FROM spans JOIN ({FUTURES_PRICES}) USING (crop_id)
    WHERE date_utc > first_day AND date_utc < last_day
)
QUALIFY row_number() OVER (
    PARTITION BY market_id, crop_id, date_utc
    ORDER BY list_position(['prices', 'trades', 'futures'], price_source)
) = 1
"""

_WIND_SPEED_COLUMNS = [
    name for name in SILVER_MEASURES if name.startswith("wind_speed")
]

MERGED_WEATHER = f"""
WITH converted AS (
    SELECT * REPLACE ({sql.expand_template("# / 3.6 AS #", _WIND_SPEED_COLUMNS)}),
        ((floor(wind_direction_10m_dominant + 0.5) % 360 + 360) % 360)::INT AS direction,
        coalesce(precipitation_sum, rain_sum) AS precip
    FROM ({LATEST_WEATHER}) JOIN ({NEAREST_MARKETS}) USING (lat, lon)
),
voted AS (
    SELECT *, count(direction) OVER (PARTITION BY market_id, date_utc, direction) AS votes
    FROM converted
)
SELECT market_id, date_utc, {sql.expand_template("median(#) AS #", SILVER_MEASURES[:13])},
    first(direction ORDER BY votes DESC, direction) AS wind_direction_10m_dominant,
    median(precip) AS precip_mm, median(rain_sum) AS precip_alt_mm, count(*) AS n_readings,
    list_sort(list(DISTINCT file_path)) AS upstream_files
FROM voted GROUP BY market_id, date_utc
"""

_GAP_FILL_TEMPLATE = """CASE WHEN today.# IS NOT NULL THEN today.#
    WHEN back1.# IS NOT NULL AND coalesce(ahead1.#, ahead2.#) IS NOT NULL THEN back1.#
    WHEN ahead1.# IS NOT NULL THEN back2.# END"""
_ADJACENT_DAY_JOINS = " ".join(
    f"LEFT JOIN merged {alias} ON {alias}.market_id = d.market_id AND {alias}.date_utc = d.date_utc + {offset}"
    for alias, offset in (
        ("back2", -2),
        ("back1", -1),
        ("today", 0),
        ("ahead1", 1),
        ("ahead2", 2),
    )
)
_IS_OUT_OF_RANGE = " OR ".join(
    f"{name} NOT BETWEEN {low} AND {high}"
    for prefix, (low, high) in PLAUSIBLE_RANGES.items()
    for name in SILVER_MEASURES
    if name.startswith(prefix)
)

SILVER_WEATHER = f"""
WITH merged AS ({MERGED_WEATHER}),
days AS (SELECT DISTINCT market_id, date_utc + unnest([0, 1, 2]) AS date_utc FROM merged),
filled AS (
    SELECT d.market_id, d.date_utc, {sql.expand_template(_GAP_FILL_TEMPLATE + " AS #", SILVER_MEASURES)},
        coalesce(today.upstream_files, []) AS upstream_files,
        ({sql.expand_template(f"(today.# IS NULL AND {_GAP_FILL_TEMPLATE} IS NOT NULL)::INT", SILVER_MEASURES, " + ")})
            * 100 / 16 AS percent_imputed
    FROM days d {_ADJACENT_DAY_JOINS}
)
SELECT *,
    CASE WHEN 2 * count(*) FILTER (len(upstream_files) > 0) OVER months <= day(last_day(date_utc))
        THEN 2 WHEN percent_imputed > 0 THEN 1 ELSE 0 END::SMALLINT AS quality_flag,
    coalesce({_IS_OUT_OF_RANGE}, false) AS is_outlier
FROM filled WHERE len(upstream_files) > 0 OR percent_imputed > 0
WINDOW months AS (PARTITION BY market_id, last_day(date_utc))
"""
