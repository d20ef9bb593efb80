"""Plain SQL that identifies suspect price files to recall, based on the valid ``records`` of the landed files."""

from mandicast.plans import terms_sql as sql

SUSPECT_FILES = f"""
SELECT file_id, file_path, count(*) AS n_prices, count(*) FILTER (ratio >= 4 OR ratio <= 0.25) AS n_extreme
FROM (
    SELECT file_id, file_path, modal_price / median(modal_price) OVER (
        PARTITION BY {sql.place_key("commodity_name")}, last_day(reported_date)
    ) AS ratio
    FROM records WHERE modal_price > 0
)
GROUP BY file_id, file_path
HAVING 20 * n_extreme >= n_prices
"""
