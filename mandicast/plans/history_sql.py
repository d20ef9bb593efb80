"""DuckDB SQL equivalents of the history jobs, run with their default arguments."""

from collections.abc import Sequence

from mandicast.defaults import LAST_LOAD
from mandicast.feeds import PRICE_MEASURES, TRADE_MEASURES, WEATHER_MEASURES
from mandicast.plans import terms_sql as sql

_NAME_COLUMNS = (
    "state_name",
    "district_name",
    "market_name",
    "commodity_name",
    "variety",
    "grade",
)
_PRICE_KEY = f"{', '.join(_NAME_COLUMNS)}, reported_date"
_CUTOFF = f"TIMESTAMP '{LAST_LOAD:%Y-%m-%d %H:%M:%S}'"
_CLEAN_TEXT_TEMPLATE = f"nullif({sql.trim('r.#')}, '') AS #"


def _number_versions_query(
    source_query: str, key: str, order_by: str, measures: Sequence[str]
) -> str:
    has_changed = sql.expand_template(
        "# IS DISTINCT FROM lag(#) OVER w", measures, " OR "
    )
    return f"""
    SELECT *, (sum(begins::INT) OVER (PARTITION BY {key} ORDER BY {order_by}))::INT AS version
    FROM (
        SELECT *, row_number() OVER w = 1 OR {has_changed} AS begins
        FROM ({source_query}) WINDOW w AS (PARTITION BY {key} ORDER BY {order_by})
    )"""


def _latest_versions_query(
    source_query: str, key: str, order_by: str, measures: Sequence[str]
) -> str:
    return f"""
    SELECT * EXCLUDE (begins) FROM ({_number_versions_query(source_query, key, order_by, measures)})
    WHERE begins QUALIFY version = max(version) OVER (PARTITION BY {key})"""


TYPED_PRICES = f"""
SELECT * FROM (
    SELECT report_id, {sql.to_utc("r.landed_at")} AS landed_at, {sql.expand_template(_CLEAN_TEXT_TEMPLATE, _NAME_COLUMNS)},
        {sql.price_date("r.reported_date")} AS reported_date,
        {sql.place_key("r.market_name")} AS market_name_norm, {sql.expand_template(_CLEAN_TEXT_TEMPLATE, ["commodity_group"])},
        {sql.expand_template(sql.price_number("r.#") + " AS #", PRICE_MEASURES)}
    FROM price_reports r
)
WHERE reported_date IS NOT NULL AND market_name IS NOT NULL AND commodity_name IS NOT NULL
"""

_NUMBERED_PRICES = _number_versions_query(
    TYPED_PRICES, _PRICE_KEY, "landed_at, report_id", PRICE_MEASURES
)

PRICE_HISTORY = f"""
SELECT report_id, landed_at, {_PRICE_KEY}, {", ".join(PRICE_MEASURES)}, version,
    lead(report_id) OVER w IS NULL AS is_latest, lead(report_id) OVER w AS superseded_by,
    lead(landed_at) OVER w AS superseded_at
FROM ({_NUMBERED_PRICES}) WHERE begins WINDOW w AS (PARTITION BY {_PRICE_KEY} ORDER BY version)
"""

LATEST_PRICES = f"""
SELECT * EXCLUDE (is_latest, superseded_by, superseded_at) FROM ({PRICE_HISTORY}) WHERE is_latest
"""

MERGE_OUTCOMES = f"""
SELECT report_id,
    CASE WHEN NOT begins THEN 'skipped' WHEN version = 1 THEN 'inserted' ELSE 'updated' END AS outcome,
    version,
    last_value(CASE WHEN begins THEN report_id END IGNORE NULLS) OVER (
        PARTITION BY {_PRICE_KEY} ORDER BY landed_at, report_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS previous_report_id
FROM ({_NUMBERED_PRICES}) QUALIFY landed_at >= {_CUTOFF}
"""

PRICES_AS_OF = f"""
WITH history AS ({PRICE_HISTORY})
SELECT known.report_id, {sql.expand_template("known.#", _NAME_COLUMNS)}, known.reported_date, known.version,
    known.modal_price, settled.version AS final_version, settled.modal_price AS final_modal_price
FROM history known JOIN history settled
    ON settled.is_latest AND known.reported_date = settled.reported_date
    AND {sql.expand_template("known.# IS NOT DISTINCT FROM settled.#", _NAME_COLUMNS, " AND ")}
WHERE known.landed_at < {_CUTOFF} AND (known.is_latest OR known.superseded_at >= {_CUTOFF})
"""

REVISION_ACTIVITY = f"""
SELECT {sql.state_key("state_name")} AS state_key,
    date_trunc('month', reported_date)::DATE AS month_start, count(*) AS n_keys,
    count(*) FILTER (versions > 1) AS n_revised, max(versions) AS max_version,
    count(*) FILTER (first_landed - reported_date > 1) AS n_late,
    max(last_landed - reported_date)::INT AS max_settle_days
FROM (
    SELECT state_name, reported_date, max(version) AS versions,
        arg_min(landed_at, version)::DATE AS first_landed,
        arg_max(landed_at, version)::DATE AS last_landed
    FROM ({PRICE_HISTORY}) GROUP BY {_PRICE_KEY}
)
GROUP BY 1, 2
"""

_TYPED_TRADES = f"""
SELECT trade_id, {sql.to_utc("r.landed_at")} AS landed_at, state_name, apmc, commodity,
    {sql.trade_date("created_at")} AS reported_date, commodity_uom,
    {sql.expand_template(sql.price_number("r.#") + " AS #", TRADE_MEASURES)}
FROM trade_reports r WHERE reported_date IS NOT NULL
"""

LATEST_TRADES = _latest_versions_query(
    _TYPED_TRADES,
    "state_name, apmc, commodity, reported_date",
    "landed_at, trade_id",
    TRADE_MEASURES,
)

WEATHER_READINGS = f"""
SELECT reading_id, {sql.to_utc("r.landed_at")} AS landed_at, {sql.finite_or_null("r.lat")} AS lat,
    {sql.finite_or_null("r.lon")} AS lon, {sql.weather_date("reading_date")} AS date_utc, file_path,
    {sql.expand_template(sql.finite_or_null("r.#") + " AS #", WEATHER_MEASURES)}
FROM weather_readings r
"""

_TYPED_WEATHER = f"SELECT * FROM ({WEATHER_READINGS}) WHERE lat + lon IS NOT NULL AND date_utc NOTNULL"
_WEATHER_ORDER = "landed_at, ends_with(file_path, '_forecast.json') DESC, reading_id"

LATEST_WEATHER = f"""
SELECT * EXCLUDE (landed_at)
FROM ({_latest_versions_query(_TYPED_WEATHER, "lat, lon, date_utc", _WEATHER_ORDER, WEATHER_MEASURES)})
"""

FORECAST_ERRORS = f"""
SELECT (date_utc - forecast.landed_at::DATE)::INT AS lead_days, count(*) AS n_pairs,
    avg(abs(forecast.temperature_2m_mean - seen.temperature_2m_mean)) AS temp_mae,
    avg(abs(forecast.precipitation_sum - seen.precipitation_sum)) AS precip_mae
FROM ({WEATHER_READINGS}) forecast JOIN ({LATEST_WEATHER}) seen USING (lat, lon, date_utc)
WHERE ends_with(forecast.file_path, '_forecast.json')
    AND NOT ends_with(seen.file_path, '_forecast.json') AND lead_days BETWEEN 0 AND 15
GROUP BY 1
"""
