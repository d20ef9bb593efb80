"""DuckDB SQL equivalents of the market jobs."""

from mandicast.plans import terms_sql as sql

KEYED_MARKETS = f"""
SELECT market_id, market_name, {sql.finite_or_null("m.lat")} AS lat, {sql.finite_or_null("m.lon")} AS lon,
    {sql.IDENTITY_KEYS}
FROM markets m
"""

REPORTING_PLACES = """
SELECT DISTINCT state_name, district_name, market_name FROM price_reports
WHERE state_name <> '' AND district_name <> '' AND market_name <> ''
"""

BEST_GEOCODES = f"""
SELECT query_text, candidate_id, display_name AS resolved_name,
    {sql.parse_decimal(sql.trim("lat"))} AS latitude,
    {sql.parse_decimal(sql.trim("lon"))} AS longitude,
    coalesce(upper(address.country_code), '') AS country_code, place_class, place_type,
    {sql.finite_or_null("c.importance")} AS importance
FROM geocode_candidates c
QUALIFY row_number() OVER (
    PARTITION BY query_text
    ORDER BY coalesce(lower(address.country_code), '') = 'in' DESC,
        coalesce({sql.finite_or_null("c.importance")}, 0) DESC, candidate_no, candidate_id
) = 1
"""

_GEOCODE_RESULT_COLUMNS = ("resolved_name", "latitude", "longitude", "country_code")

GEOCODED_MARKETS = f"""
WITH best AS ({BEST_GEOCODES}),
parts AS (
    SELECT *, {sql.trim("market_name || ' ' || district_name || ' ' || state_name")} AS whole,
        nullif({sql.trim("district_name")}, '') AS district,
        nullif({sql.trim("state_name")}, '') AS state
    FROM ({REPORTING_PLACES})
),
asked AS (
    SELECT state_name, district_name, market_name,
        if(whole = '' OR contains(lower(whole), 'india'), whole, whole || ' India') AS name_query,
        if(coalesce(district, state) IS NULL, NULL, concat_ws(' ', district, state, 'India'))
            AS district_query
    FROM parts
)
SELECT asked.*,
    CASE WHEN {sql.has_coordinates("own.latitude", "own.longitude")} THEN 'name'
        WHEN area.query_text IS NOT NULL THEN 'district' END AS resolution_strategy,
    {sql.expand_template("if(resolution_strategy = 'name', own.#, area.#) AS #", _GEOCODE_RESULT_COLUMNS)}
FROM asked
LEFT JOIN best own ON own.query_text = name_query
LEFT JOIN best area ON area.query_text = district_query
"""

MERGED_MASTER = f"""
WITH known AS (
    SELECT *, {sql.has_coordinates("lat", "lon")} AS usable FROM ({KEYED_MARKETS})
    QUALIFY market_id = min(market_id) OVER (PARTITION BY state_key, district_key, market_key)
),
reported AS (
    SELECT * FROM (
        SELECT *, {sql.IDENTITY_KEYS}, {sql.has_coordinates("latitude", "longitude")} AS usable
        FROM ({GEOCODED_MARKETS})
    )
    WHERE '' NOT IN (state_key, district_key, market_key)
    QUALIFY row_number() OVER (
        PARTITION BY state_key, district_key, market_key
        ORDER BY usable DESC, resolution_strategy IS DISTINCT FROM 'name',
            state_name, district_name, market_name
    ) = 1
)
SELECT state_key, district_key, market_key,
    coalesce(
        known.market_id, 'N' || left(sha256(concat_ws('|', state_key, district_key, market_key)), 32)
    ) AS market_id,
    known.market_id AS kept_market_id,
    coalesce(known.market_name, {sql.trim("reported.market_name")}) AS market_name,
    if(reported.usable AND known.usable IS NOT TRUE, latitude, known.lat) AS lat,
    if(reported.usable AND known.usable IS NOT TRUE, longitude, known.lon) AS lon,
    CASE WHEN known.market_id IS NULL THEN 'inserted'
        WHEN reported.usable AND NOT known.usable THEN 'located' ELSE 'kept' END AS action
FROM known FULL JOIN reported USING (state_key, district_key, market_key)
"""

NEAREST_MARKETS = f"""
SELECT spot.lat, spot.lon, market_id, {sql.distance_km("spot", "market")} AS distance_km
FROM (SELECT DISTINCT lat, lon FROM weather_readings WHERE isfinite(lat) AND isfinite(lon)) spot
JOIN ({KEYED_MARKETS}) market
    ON {sql.has_coordinates("market.lat", "market.lon")} AND {sql.distance_km("spot", "market")} <= 25
QUALIFY distance_km <= min(distance_km) OVER (PARTITION BY spot.lat, spot.lon) + 1e-9
"""

DUPLICATE_GROUPS = f"""
WITH RECURSIVE keyed AS ({KEYED_MARKETS}),
links AS (
    SELECT a.market_id, b.market_id AS other
    FROM keyed a JOIN keyed b USING (market_key)
    WHERE (a.state_key = b.state_key AND a.district_key = b.district_key)
        OR (market_key <> '' AND {sql.has_coordinates("a.lat", "a.lon")}
            AND {sql.has_coordinates("b.lat", "b.lon")} AND {sql.distance_km("a", "b")} <= 10)
),
chains AS (
    SELECT market_id, other FROM links
    UNION SELECT chains.market_id, links.other FROM chains JOIN links ON links.market_id = chains.other
)
SELECT market_id, min(other) AS canonical_market_id, count(*) AS group_size
FROM chains GROUP BY market_id
"""
