"""Data quality checks and profiling: constraints not enforced by file storage, quality gates and coverage."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    create_map,
    date_format,
    explode,
    lit,
    percentile_approx,
    sequence,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_json,
    when,
)

from mandicast.functions.dates import days_in_month, month_start
from mandicast.functions.hashing import concat_id_parts
from mandicast.functions.states import state_key
from mandicast.functions.text import place_key
from mandicast.operators.frames import union_batches
from mandicast.operators.markets import IDENTITY_COLUMNS, with_identity_keys
from mandicast.operators.medians import exact_medians
from mandicast.session import broadcast_if_small

# Thresholds each layer must exceed: rows per file, fraction of days covered per month, and fraction of labelled rows.
GATE_THRESHOLDS = {"bronze_rows": 0.0, "silver_days": 0.5, "gold_labels": 0.3}
# A file is flagged as suspect if at least this fraction of its prices are outliers.
SUSPECT_SHARE = 0.05


def count_by_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the row count per key as ``count``. An existing ``count`` column is used as the row weight."""
    weight = col("count") if "count" in df.columns else lit(1)
    return df.groupBy(*key_columns).agg(F.sum(weight).alias("count"))


def check_unique_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Check key uniqueness, counting every row after the first for a key as a violation."""
    return _build_findings(
        count_by_key(df, key_columns), key_columns, col("count"), col("count") - 1
    )


def check_row_rule(
    df: DataFrame, key_columns: Sequence[str], condition: Column
) -> DataFrame:
    """Check a row-level constraint, counting rows where ``condition`` is false or null as violations."""
    return _build_findings(df, key_columns, lit(1), when(condition, 0).otherwise(1))


def check_foreign_keys(
    df: DataFrame, key_columns: Sequence[str], parent_df: DataFrame
) -> DataFrame:
    """Check referential integrity, counting rows whose key is missing from ``parent_df`` as violations."""
    parent_keys = (
        parent_df.select(*key_columns).distinct().withColumn("is_known", lit(True))
    )
    counts = count_by_key(df, key_columns).join(parent_keys, list(key_columns), "left")
    return _build_findings(
        counts,
        key_columns,
        col("count"),
        when(col("is_known"), 0).otherwise(col("count")),
    )


def union_findings(checks: Mapping[str, DataFrame]) -> DataFrame:
    """Union the findings of several checks, tagging each row with its ``check_name``."""
    return union_batches(
        findings.select(lit(name).alias("check_name"), "*")
        for name, findings in checks.items()
    )


def summarize_checks(findings: DataFrame, check_names: Sequence[str]) -> DataFrame:
    """Return the total rows checked and violations per check, including checks on empty tables."""
    all_checks = findings.sparkSession.range(1).select(
        explode(lit(list(check_names))).alias("check_name")
    )
    totals = (
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("rows_checked", "violations")
    )
    return union_batches([findings, all_checks]).groupBy("check_name").agg(*totals)


def rows_per_file_gate(files: DataFrame) -> DataFrame:
    """Check that each captured file has at least one row."""
    return _evaluate_gate(files, "bronze_rows", col("file_path"), col("row_count"))


def days_per_month_gate(market_days: DataFrame) -> DataFrame:
    """Check that each market has weather data for most days of every month in its date range."""
    monthly_counts = market_days.groupBy(
        "market_id", month_start("date_utc").alias("month")
    ).count()
    month_range = sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH"))
    market_ranges = monthly_counts.groupBy("market_id").agg(month_range.alias("span"))
    expected_months = market_ranges.select("market_id", explode("span").alias("month"))
    return _evaluate_gate(
        expected_months.join(monthly_counts, ["market_id", "month"], "left"),
        "silver_days",
        concat_ws("/", "market_id", date_format("month", "yyyy-MM")),
        coalesce("count", lit(0)) / days_in_month("month"),
    )


def label_coverage_gate(
    df: DataFrame, label_column: str, feature_version: str
) -> DataFrame:
    """Check that the fraction of labelled rows in a gold snapshot exceeds the threshold."""
    coverage = df.agg(avg(col(label_column).isNotNull().cast("int")).alias("share"))
    return _evaluate_gate(
        coverage, "gold_labels", lit(feature_version), coalesce("share", lit(0.0))
    )


def value_counts(df: DataFrame, count_column: str) -> DataFrame:
    """Count the occurrences of each non-null value in a single-column DataFrame."""
    return df.dropna().groupBy(*df.columns).agg(count("*").alias(count_column))


def state_coverage(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Count each feed's raw rows per state, pre-aggregating by raw state name before normalizing it."""
    counts = union_batches(
        df.groupBy("state_name").agg(count("*").alias(name))
        for name, df in (("trade_rows", trades), ("price_rows", prices))
    ).fillna(0)
    state_counts = counts.groupBy(state_key("state_name").alias("state_key")).agg(
        F.sum("trade_rows").alias("trade_rows"), F.sum("price_rows").alias("price_rows")
    )
    return state_counts.withColumn("diff", col("trade_rows") - col("price_rows"))


def price_quantiles(prices: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate the p01, p50 and p99 prices per crop and month, with a relative rank error of ``1 / accuracy``."""
    quantiles = percentile_approx("modal_price", [0.01, 0.5, 0.99], accuracy)
    return (
        _with_crop_month(prices.filter(col("modal_price") > 0))
        .groupBy("crop_id", "month_start")
        .agg(
            count("*").alias("n_prices"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p01", "p50", "p99"))
            ),
        )
    )


def extreme_prices(prices: DataFrame, factor: float = 4.0) -> DataFrame:
    """Return prices at least ``factor`` times above or below their crop's monthly median.

    These outliers are mostly digit entry errors. Scans ``prices`` three times.
    """
    positive_prices = _with_crop_month(prices.filter(col("modal_price") > 0))
    key_columns = ["crop_id", "month_start"]
    medians = exact_medians(
        positive_prices, key_columns, "modal_price"
    ).withColumnRenamed("median", "median_price")
    ratio = col("modal_price") / col("median_price")
    with_ratio = positive_prices.join(
        broadcast_if_small(medians), key_columns
    ).withColumn("ratio", ratio)
    return with_ratio.filter((col("ratio") >= factor) | (col("ratio") <= 1 / factor))


def suspect_files(records: DataFrame, min_share: float = SUSPECT_SHARE) -> DataFrame:
    """Return files where at least ``min_share`` of positive prices are ``extreme_prices``, with both counts."""
    file_key = ["file_id", "file_path"]
    prices = records.filter(col("modal_price") > 0).select(
        *file_key, "commodity_name", "reported_date", "modal_price"
    )
    outlier_counts = (
        extreme_prices(prices).groupBy(*file_key).agg(count("*").alias("n_extreme"))
    )
    file_counts = (
        prices.groupBy(*file_key)
        .agg(count("*").alias("n_prices"))
        .join(outlier_counts, file_key)
    )
    return file_counts.filter(col("n_extreme") / col("n_prices") >= min_share)


def market_coverage(prices: DataFrame) -> DataFrame:
    """Estimate the number of distinct markets reporting each crop, per month and overall.

    Monthly theta sketches are merged for the overall estimate, so the input is scanned once. Sketches are
    exact up to 4,096 markets and have about 1.6% error beyond that, regardless of row order or duplicates.
    """
    month = date_format("reported_date", "yyyy-MM").alias("month")
    monthly_sketches = (
        with_identity_keys(prices)
        .groupBy(place_key("commodity_name").alias("crop_id"), month)
        .agg(
            count("*").alias("reports"),
            theta_sketch_agg(concat_id_parts(*IDENTITY_COLUMNS)).alias("markets"),
        )
    )
    return (
        monthly_sketches.withColumn("period", explode(array("month", lit("all"))))
        .groupBy("crop_id", "period")
        .agg(
            F.sum("reports").alias("n_reports"),
            theta_sketch_estimate(theta_union_agg("markets")).alias("approx_markets"),
        )
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return one row per column with its ``row_count`` and ``null_count``, computed in a single scan."""
    non_null_counts = create_map(
        *(expr for name in df.columns for expr in (lit(name), count(name)))
    )
    counts = df.agg(count("*").alias("row_count"), non_null_counts.alias("counts"))
    column_counts = counts.select(
        explode("counts").alias("column_name", "filled"), "row_count"
    )
    return column_counts.withColumn(
        "null_count", col("row_count") - col("filled")
    ).drop("filled")


def _with_crop_month(prices: DataFrame) -> DataFrame:
    return prices.withColumns(
        {
            "crop_id": place_key("commodity_name"),
            "month_start": month_start("reported_date"),
        }
    )


def _build_findings(
    df: DataFrame, key_columns: Sequence[str], rows_checked: Column, violations: Column
) -> DataFrame:
    """Return one row per ``violating_key``, plus a null-key row aggregating all passing rows."""
    counts = df.select(
        *key_columns, rows_checked.alias("rows_checked"), violations.alias("violations")
    )
    violating_key = when(
        col("violations") > 0,
        to_json(struct(*key_columns), {"ignoreNullFields": "false"}),
    )
    return counts.groupBy(violating_key.alias("violating_key")).agg(
        F.sum("rows_checked").alias("rows_checked"),
        F.sum("violations").alias("violations"),
    )


def _evaluate_gate(
    df: DataFrame, gate: str, subject: Column, observed: Column
) -> DataFrame:
    return df.select(
        lit(gate).alias("gate"),
        subject.alias("subject"),
        observed.cast("double").alias("observed"),
        lit(GATE_THRESHOLDS[gate]).alias("threshold"),
    ).withColumn("passed", col("observed") > col("threshold"))
