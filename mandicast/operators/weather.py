"""Clean daily weather per market: convert units, aggregate, forward-fill short gaps and add quality flags.

After aggregation each market has one row per day, so window sizes are bounded by the number of days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    explode,
    lead,
    lit,
    pmod,
    sequence,
    sort_array,
    unix_date,
    when,
)

from mandicast.feeds import WEATHER_MEASURES
from mandicast.functions.dates import days_in_month, month_start
from mandicast.session import broadcast_if_small, run_concurrently, counted_for_join

WIND_DIRECTION = "wind_direction_10m_dominant"
SILVER_MEASURES = (*WEATHER_MEASURES[:14], "precip_mm", "precip_alt_mm")

KMH_PER_MS = 3.6
MAX_FILL_GAP_DAYS = 2
# A market with more weather points than this is treated as a hot key.
HOT_MARKET_POINT_THRESHOLD = 100
GOOD, IMPUTED, LOW_COVERAGE = 0, 1, 2

# Plausible range of daily values in standard units, keyed by measure name prefix.
PLAUSIBLE_RANGES = {
    "temperature": (-60, 60),
    "wet_bulb_temperature": (-60, 45),
    "cloud_cover": (0, 100),
    "relative_humidity": (0, 100),
    "wind_speed": (0, 90),
    "precip": (0, 1600),
}

_MEASURE_BITS = {name: 1 << index for index, name in enumerate(SILVER_MEASURES)}


def standardize_units(readings: DataFrame) -> DataFrame:
    """Convert wind speed to m/s and direction to whole degrees, and add canonical and alternative rainfall columns."""
    speed_columns = (name for name in WEATHER_MEASURES if name.startswith("wind_speed"))
    return readings.withColumns(
        {
            **{name: col(name) / KMH_PER_MS for name in speed_columns},
            WIND_DIRECTION: F.round(pmod(WIND_DIRECTION, lit(360))).cast("int") % 360,
            "precip_mm": coalesce("precipitation_sum", "rain_sum"),
            "precip_alt_mm": col("rain_sum"),
        }
    )


def aggregate_by_market(readings: DataFrame, places: DataFrame) -> DataFrame:
    """Return one row per market and day with the median of the current readings across its mapped points.

    Wind direction is circular and has no median, so it uses the mode (lowest value on ties). ``measured`` is
    a bitmask of the non-null measures. Gap detection uses only this mask, so Spark can prune measure
    columns that a job never reads. ``places`` is scanned several times and should be checkpointed.

    Regular markets have few values, which are collected into arrays and sorted. Only hot markets use the
    more expensive aggregates, which pre-aggregate value counts before the shuffle.
    """
    bitmask_sql = " | ".join(
        f"if({name} IS NULL, 0, {bit})" for name, bit in _MEASURE_BITS.items()
    )
    standardized = standardize_units(readings).withColumn(
        "measured", F.expr(bitmask_sql)
    )
    hot_markets = (
        places.groupBy("market_id")
        .count()
        .filter(col("count") > HOT_MARKET_POINT_THRESHOLD)
        .select("market_id")
    )
    points, (hot_markets, has_hot_markets) = run_concurrently(
        readings.sparkSession,
        lambda: broadcast_if_small(places.select("lat", "lon", "market_id")),
        lambda: counted_for_join(hot_markets),
    )
    market_readings = standardized.join(points, ["lat", "lon"])
    if not has_hot_markets:
        return _aggregate_with_lists(market_readings)
    regular_rows, hot_rows = (
        market_readings.join(hot_markets, "market_id", how)
        for how in ("left_anti", "left_semi")
    )
    return _aggregate_with_lists(regular_rows).unionByName(
        _aggregate_readings(hot_rows, "median({})", "mode({}, true)")
    )


def clean_weather(
    daily_weather: DataFrame, max_gap_days: int = MAX_FILL_GAP_DAYS
) -> DataFrame:
    """Forward-fill short gaps in daily market weather and add quality flags."""
    return with_weather_quality(fill_short_gaps(daily_weather, max_gap_days)).drop(
        "n_readings"
    )


def fill_short_gaps(
    daily_weather: DataFrame, max_gap_days: int = MAX_FILL_GAP_DAYS
) -> DataFrame:
    """Forward-fill each measure across gaps of up to ``max_gap_days`` days between two non-null values.

    Longer and open-ended gaps are left entirely unfilled. A missing day gets a row, with ``n_readings``
    set to 0, only if at least one value is imputed. Adds ``percent_imputed``.
    """
    window = Window.partitionBy("market_id").orderBy("day_no")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def measured_between(start: int, end: int) -> Column:
        return coalesce(
            bit_or("measured").over(window.rangeBetween(start, end)), lit(0)
        )

    # A day can be filled if the values before and after it are at most max_gap_days + 1 days apart.
    span = max_gap_days + 1
    known_mask = col("measured")
    for lag in range(1, span):
        known_mask = known_mask.bitwiseOR(
            measured_between(-lag, -1).bitwiseAND(measured_between(1, span - lag))
        )

    forward_filled = {
        name: F.expr(f"last({name}, true)").over(cumulative_window)
        for name in SILVER_MEASURES
    }
    filled_days = _add_missing_days(daily_weather, max_gap_days).withColumns(
        {"known": known_mask, **forward_filled}
    )
    imputed_count = bit_count("known") - bit_count("measured")
    return filled_days.filter((col("n_readings") > 0) | (imputed_count > 0)).select(
        "market_id",
        date_from_unix_date("day_no").alias("date_utc"),
        *(
            F.expr(f"if((known & {bit}) = 0, NULL, {name}) AS {name}")
            for name, bit in _MEASURE_BITS.items()
        ),
        "n_readings",
        "upstream_files",
        (imputed_count * 100.0 / len(SILVER_MEASURES)).alias("percent_imputed"),
    )


def with_weather_quality(filled_weather: DataFrame) -> DataFrame:
    """Add ``quality_flag`` and ``is_outlier``. Coverage is low if at most half of a month's days have readings."""
    month_window = Window.partitionBy("market_id", month_start("date_utc"))
    days_with_readings = count_if(col("n_readings") > 0).over(month_window)
    quality_flag = (
        when(days_with_readings * 2 <= days_in_month("date_utc"), LOW_COVERAGE)
        .when(col("percent_imputed") > 0, IMPUTED)
        .otherwise(GOOD)
    )
    out_of_range_sql = " OR ".join(
        f"{name} < {low} OR {name} > {high}"
        for prefix, (low, high) in PLAUSIBLE_RANGES.items()
        for name in SILVER_MEASURES
        if name.startswith(prefix)
    )
    is_outlier = F.expr(f"({out_of_range_sql}) IS TRUE")
    return filled_weather.withColumns(
        {"quality_flag": quality_flag.cast("smallint"), "is_outlier": is_outlier}
    )


def _aggregate_with_lists(readings: DataFrame) -> DataFrame:
    """Aggregate using collected arrays. Downstream windows reuse the single shuffle by market."""
    collected = _aggregate_readings(
        readings.repartition("market_id"),
        "sort_array(collect_list({}))",
        "collect_list({})",
    )
    median_sql = (
        "get({0}, int((size({0}) - 1) DIV 2)) / 2 + get({0}, int(size({0}) DIV 2)) / 2"
    )
    mode_sql = "array_min(transform({0}, value -> struct(size(array_remove({0}, value)), value))).value"
    return collected.withColumns(_build_measure_expressions(median_sql, mode_sql))


def _build_measure_expressions(median_sql: str, mode_sql: str) -> dict[str, Column]:
    templates = dict.fromkeys(SILVER_MEASURES, median_sql) | {WIND_DIRECTION: mode_sql}
    return {name: F.expr(template.format(name)) for name, template in templates.items()}


def _aggregate_readings(
    readings: DataFrame, median_sql: str, mode_sql: str
) -> DataFrame:
    """Aggregate readings per market and day, using the given SQL templates for the median and mode."""
    return readings.groupBy("market_id", "date_utc").agg(
        *(
            expr.alias(name)
            for name, expr in _build_measure_expressions(median_sql, mode_sql).items()
        ),
        count("*").alias("n_readings"),
        sort_array(collect_set("file_path")).alias("upstream_files"),
        bit_or("measured").alias("measured"),
    )


def _add_missing_days(daily_weather: DataFrame, max_gap_days: int) -> DataFrame:
    """Add ``day_no`` and insert a placeholder row for each missing day in gaps of up to ``max_gap_days``."""
    next_date = lead("date_utc").over(
        Window.partitionBy("market_id").orderBy("date_utc")
    )
    days_to_add = when(col("absent") <= max_gap_days, col("absent")).otherwise(0)
    defaults = {"measured": lit(0), "n_readings": lit(0), "upstream_files": array()}
    is_missing = col("offset") > 0
    return (
        daily_weather.withColumn("absent", datediff(next_date, "date_utc") - 1)
        .withColumn("offset", explode(sequence(lit(0), days_to_add)))
        .withColumn("day_no", unix_date("date_utc") + col("offset"))
        .withColumns(
            {
                name: when(is_missing, default).otherwise(col(name))
                for name, default in defaults.items()
            }
        )
    )
