"""Model features and labels.

The time series have gaps, so window frames use calendar-day ranges rather than row offsets. A series has
at most one row per day, so the size of each window is bounded by the number of days it spans.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    cos,
    datediff,
    dayofyear,
    get,
    greatest,
    lit,
    sin,
    stddev_samp,
    struct,
    try_divide,
    unix_date,
    when,
)

from mandicast.functions.hashing import stable_id
from mandicast.operators.prices import CROP_DAY_KEY, SERIES_KEY

HORIZON_DAYS = 7
ROLLING_DAYS = 30
DAYS_PER_YEAR = 365.25
TEST_DAYS, VALIDATION_DAYS = 30, 60

LABEL = "target_pct_change_7d"
WEATHER_FEATURES = (
    "temp_lag_1",
    "temp_lag_7",
    "precip_cum_7",
    "temp_roll_30",
    "temp_std_30",
    "days_since_rain",
    "percent_imputed",
)
# The clean weather columns needed to compute those features.
WEATHER_INPUTS = (
    "market_id",
    "date_utc",
    "temperature_2m_mean",
    "precip_mm",
    "percent_imputed",
)
CALENDAR_FEATURES = ("day_of_year", "doy_sin", "doy_cos")
MODEL_INPUTS = (*WEATHER_FEATURES, *CALENDAR_FEATURES, "price_t")
GOLD_COLUMNS = (*CROP_DAY_KEY, "feature_id", "feature_version", *MODEL_INPUTS, LABEL)


def weather_features(weather: DataFrame) -> DataFrame:
    """Compute lag, rolling and dry-spell features from clean market weather, without look-ahead."""
    window = _day_ordered_window("market_id")
    temperature = col("temperature_2m_mean")
    last_rain_date = F.max(when(col("precip_mm") > 0, col("date_utc"))).over(window)
    return _with_day_no(weather).select(
        "market_id",
        "date_utc",
        F.max(temperature).over(window.rangeBetween(-1, -1)).alias("temp_lag_1"),
        F.max(temperature).over(window.rangeBetween(-7, -7)).alias("temp_lag_7"),
        F.sum("precip_mm").over(window.rangeBetween(-6, 0)).alias("precip_cum_7"),
        avg(temperature)
        .over(window.rangeBetween(1 - ROLLING_DAYS, 0))
        .alias("temp_roll_30"),
        stddev_samp(temperature)
        .over(window.rangeBetween(1 - ROLLING_DAYS, 0))
        .alias("temp_std_30"),
        datediff("date_utc", last_rain_date).alias("days_since_rain"),
        "percent_imputed",
    )


def calendar_features(day: str = "date_utc") -> dict[str, Column]:
    """Return the day of year and its cyclical sine/cosine encoding, which keeps December close to January."""
    angle = 2 * math.pi * dayofyear(day) / DAYS_PER_YEAR
    return {"day_of_year": dayofyear(day), "doy_sin": sin(angle), "doy_cos": cos(angle)}


def price_labels(prices: DataFrame) -> DataFrame:
    """Pair each daily price with the price exactly 7 days later and compute the fractional change."""
    future_price = F.max("price_value").over(
        _day_ordered_window(*SERIES_KEY).rangeBetween(HORIZON_DAYS, HORIZON_DAYS)
    )
    price_pairs = _with_day_no(prices).select(
        *CROP_DAY_KEY,
        col("price_value").alias("price_t"),
        future_price.alias("price_t7"),
    )
    return price_pairs.withColumn(LABEL, try_divide("price_t7", "price_t") - 1)


def with_lagged_label(labels: DataFrame, output_column: str) -> DataFrame:
    """Add the label from 7 days earlier, the most recent one known as of each row's date."""
    lagged_label = F.max(LABEL).over(
        _day_ordered_window(*SERIES_KEY).rangeBetween(-HORIZON_DAYS, -HORIZON_DAYS)
    )
    return _with_day_no(labels).withColumn(output_column, lagged_label).drop("day_no")


def gold_rows(prices: DataFrame, weather: DataFrame, feature_version: str) -> DataFrame:
    """Build the features and label for each daily price. Prices without weather get null weather features."""
    rows = _with_weather(price_labels(prices), weather_features(weather))
    version = lit(feature_version)
    return rows.withColumns(
        {
            "feature_id": stable_id(version, *CROP_DAY_KEY),
            "feature_version": version,
            **calendar_features(),
        }
    ).select(*GOLD_COLUMNS)


def with_time_split(gold: DataFrame) -> DataFrame:
    """Add ``age_days`` relative to the latest date, the time-based ``split``, and a ``usable`` flag for the label.

    Labels look 7 days ahead, so one that crosses into the next split would cause data leakage. Reads ``gold``
    twice, so pass a stored or checkpointed snapshot.
    """

    def assign_split(age: Column) -> Column:
        return (
            when(age < TEST_DAYS, "test")
            .when(age < TEST_DAYS + VALIDATION_DAYS, "validation")
            .otherwise("train")
        )

    age, (latest_date,) = col("age_days"), gold.agg(F.max("date_utc")).first()
    gold_with_age = gold.withColumn("age_days", datediff(lit(latest_date), "date_utc"))
    is_usable = col(LABEL).isNotNull() & (
        assign_split(age) == assign_split(age - HORIZON_DAYS)
    )
    return gold_with_age.withColumns({"split": assign_split(age), "usable": is_usable})


def diff_snapshots(
    old: DataFrame, new: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Return the rows inserted, deleted or updated between two gold snapshots, with their new values."""
    value_columns = (*WEATHER_FEATURES, "price_t", LABEL)
    joined = old.select(*CROP_DAY_KEY, struct(*value_columns).alias("old")).join(
        new.select(*CROP_DAY_KEY, struct(*value_columns).alias("new")),
        list(CROP_DAY_KEY),
        "full",
    )

    def has_changed(name: str) -> Column:
        before = col("old")[name]
        after = col("new")[name]
        return coalesce(
            F.abs(before - after) > tolerance, before.isNull() != after.isNull()
        )

    change_type = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "deleted")
        .when(greatest(*map(has_changed, value_columns)), "updated")
    )
    return joined.select(
        *CROP_DAY_KEY,
        change_type.alias("change_type"),
        col("old.price_t").alias("old_price"),
        col("old")[LABEL].alias("old_target"),
        "new.*",
    ).dropna(subset="change_type")


def _with_weather(prices: DataFrame, weather: DataFrame) -> DataFrame:
    """Add the weather features for each price's market and date.

    Both sides are already partitioned by market, but Spark would reshuffle them to join on market and date. To
    avoid that, join on market only and look up the date in that market's array of daily features.
    """
    days = collect_list(struct("date_utc", *WEATHER_FEATURES))
    weather_by_market = weather.groupBy("market_id").agg(
        days.alias("days"), days["date_utc"].alias("dates")
    )
    day_features = get("days", array_position("dates", col("date_utc")).cast("int") - 1)
    joined = prices.join(
        weather_by_market.hint("merge"), "market_id", "left"
    ).withColumn("day", day_features)
    return joined.select(
        *prices.columns, *(col("day")[name].alias(name) for name in WEATHER_FEATURES)
    )


def _with_day_no(df: DataFrame) -> DataFrame:
    """Add ``day_no``. A named sort column lets Spark evaluate all frames of a series with one window and one sort."""
    return df.withColumn("day_no", unix_date("date_utc"))


def _day_ordered_window(*partition_columns: str) -> WindowSpec:
    return Window.partitionBy(*partition_columns).orderBy("day_no")
