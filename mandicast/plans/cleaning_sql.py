"""DuckDB SQL equivalents of the cleaning jobs."""

from mandicast.plans import terms_sql as sql


def _sanitize_path_part(expr: str, allowed_chars: str) -> str:
    underscored = (
        f"regexp_replace({sql.trim(expr)}, '{sql.WHITESPACE_PATTERN}+', '_', 'g')"
    )
    return f"regexp_replace({underscored}, '[^{allowed_chars}]', '', 'g')"


NAME_KEYS = f"""
SELECT market_name, count(*) AS n_rows, {sql.place_key("market_name")} AS place_key,
    {_sanitize_path_part("lower(market_name)", "a-z0-9_")} AS key_part,
    {_sanitize_path_part("market_name", "A-Za-z0-9._-")} AS file_part
FROM price_reports WHERE market_name IS NOT NULL GROUP BY market_name
"""

STATE_KEYS = f"""
SELECT state_name, count(*) AS n_rows, {sql.state_key("state_name")} AS state_key
FROM (
    SELECT state_name FROM price_reports
    UNION ALL SELECT state_name FROM trade_reports
    UNION ALL SELECT state_name FROM markets
)
WHERE state_name IS NOT NULL GROUP BY state_name
"""

PARSED_DATES = f"""
SELECT raw_text, count(*) AS n_rows, {sql.price_date("raw_text")} AS price_date,
    {sql.trade_date("raw_text")} AS trade_date, {sql.weather_date("raw_text")} AS weather_date,
    coalesce(
        {sql.weather_date(sql.trim("raw_text"))},
        {sql.parse_date(sql.trim("raw_text"), "%d-%m-%Y", "%d/%m/%Y", "%Y/%m/%d", "%m/%d/%Y")}
    ) AS general_date
FROM (
    SELECT reported_date AS raw_text FROM price_reports
    UNION ALL SELECT created_at FROM trade_reports
    UNION ALL SELECT reading_date FROM weather_readings
)
WHERE raw_text IS NOT NULL GROUP BY raw_text
"""

PARSED_NUMBERS = f"""
SELECT raw_text, count(*) AS n_values, {sql.price_number("raw_text")} AS price_number,
    {sql.parse_decimal("regexp_replace(raw_text, '[^0-9.+-]', '', 'g')")} AS station_number,
    {sql.parse_decimal("regexp_extract(raw_text, '-?[0-9]+([.][0-9]+)?')")} AS bulletin_number
FROM (SELECT unnest([arrivals, min_price, max_price, modal_price]) AS raw_text FROM price_reports)
WHERE raw_text IS NOT NULL GROUP BY raw_text
"""
