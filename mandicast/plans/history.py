"""Jobs that parse reports into typed rows and track their revision history."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, xxhash64

from mandicast.defaults import LAST_LOAD
from mandicast.functions.geo import tile
from mandicast.functions.paths import file_name, parse_filename_geography
from mandicast.operators import reports
from mandicast.operators.bloom import apply_bloom_filter
from mandicast.operators.versions import number_versions
from mandicast.plans.incremental import merge_batch
from mandicast.plans.views import Views
from mandicast.session import checkpointed, run_concurrently, repartition_if_small
from mandicast.sources import layers
from mandicast.sources.publishing import publish_view
from mandicast.sources.storage import Warehouse
from mandicast.sources.tables import PRICE_REPORTS, WEATHER_READINGS, read_table

# Sort columns within a monthly weather shard, for each layout.
SHARD_LAYOUTS = {
    "place": ("place_name_norm", "date_utc"),
    "tile": ("lat_tile", "lon_tile", "date_utc"),
}


def type_price_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return valid price reports as typed rows and quarantine the rest with a rejection reason."""
    raw_df = repartition_if_small(read_table(spark, data_dir, PRICE_REPORTS))
    rejected_table = Warehouse(spark, output_dir).table(layers.REJECTED_PRICE_REPORTS)
    rejected_table.append_new(reports.get_rejected_prices(raw_df))
    return reports.parse_price_reports(raw_df)


def price_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each price, including which report superseded it and when."""
    return reports.price_history(Views(spark, data_dir).typed_prices)


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each price."""
    return Views(spark, data_dir).current_prices


def latest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each market yard's daily trade records."""
    return Views(spark, data_dir).current_trades


def latest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest weather per location and day, with observations superseding forecasts."""
    return Views(spark, data_dir).current_weather


def prices_as_known(
    spark: SparkSession, data_dir: str, moment: datetime = LAST_LOAD
) -> DataFrame:
    """Return point-in-time prices as of ``moment``, alongside their final corrected values."""
    return reports.get_prices_as_of(Views(spark, data_dir).typed_prices, moment)


def revision_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late-arriving prices and revision counts per state and month."""
    return reports.revisions_by_month(Views(spark, data_dir).typed_prices)


def weather_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast errors against the superseding observations, by lead time."""
    return reports.compute_forecast_errors(Views(spark, data_dir).typed_weather)


def validate_price_reports(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Quarantine invalid reports with a rejection reason and return the valid ones in the log schema."""
    log_table = warehouse.table(layers.PRICE_REPORT_LOG)
    rejected_table = warehouse.table(layers.REJECTED_PRICE_REPORTS)
    valid_df, _ = run_concurrently(
        warehouse.spark,
        lambda: checkpointed(log_table.conform(reports.parse_price_reports(raw_df))),
        # Without the checkpoint, Spark would shuffle all reports for the lookup before filtering to the invalid ones.
        lambda: rejected_table.append_new(
            checkpointed(reports.get_rejected_prices(raw_df))
        ),
    )
    return valid_df


def merge_price_reports(warehouse: Warehouse, raw_df: DataFrame) -> list[str]:
    """Merge raw reports into the history table and return the affected partitions.

    The merge is idempotent, and rerunning it completes an interrupted attempt.
    """
    log_table = warehouse.table(layers.PRICE_REPORT_LOG)
    history_table = warehouse.table(layers.PRICE_HISTORY)
    valid_df = validate_price_reports(warehouse, raw_df)
    return merge_batch(
        valid_df,
        log_table,
        history_table,
        reports.price_history,
        reports.PRICE_KEY,
        by_day=True,
    )


def apply_price_revisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = LAST_LOAD,
) -> DataFrame:
    """Load the history up to ``cutoff``, merge in all later reports, and return their merge outcomes.

    The outcome is ``inserted`` for a new price, ``skipped`` for a duplicate, or ``updated`` for a revision.
    """
    warehouse = Warehouse(spark, output_dir)
    raw_df = repartition_if_small(read_table(spark, data_dir, PRICE_REPORTS))
    is_new = col("landed_at") >= cutoff
    merge_price_reports(warehouse, raw_df.filter(~is_new))
    partitions = merge_price_reports(warehouse, raw_df.filter(is_new))
    log_df = warehouse.table(layers.PRICE_REPORT_LOG).read(
        layers.to_monthly_partitions(partitions)
    )
    # A new report can only have earlier versions if its date already had reports before the cutoff.
    known_days_df = log_df.filter(~is_new).select("reported_date").distinct()
    key_hash = xxhash64(*reports.PRICE_KEY)
    late_df = log_df.filter(is_new).join(
        broadcast(known_days_df), "reported_date", "left_semi"
    )
    late_df = checkpointed(late_df.select(key_hash.alias("key_hash")))

    def filter_to_batch_keys(df: DataFrame) -> DataFrame:
        prior_df = apply_bloom_filter(
            df.filter(~is_new).withColumn("key_hash", key_hash), late_df, "key_hash"
        )
        return df.filter(is_new).union(prior_df.drop("key_hash"))

    batch_df = number_versions(
        filter_to_batch_keys(log_df), reports.PRICE_VERSIONING
    ).filter(is_new)
    return reports.classify_merge_outcomes(
        batch_df,
        filter_to_batch_keys(warehouse.table(layers.PRICE_HISTORY).read(partitions)),
    )


def write_weather_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layout: str = "place",
    view: str | None = None,
) -> DataFrame:
    """Write dated weather readings as monthly Parquet shards and publish a narrow, persistent view.

    Partitioning by place and month would leave only about 30 rows per partition. Each month's shards are
    sorted by ``place`` or ``tile`` instead, so readers can skip data using Parquet statistics.
    """
    if layout not in SHARD_LAYOUTS:
        raise ValueError(
            f"unknown layout {layout!r}; use one of {tuple(SHARD_LAYOUTS)}"
        )
    readings_df = reports.filter_dated_weather(
        repartition_if_small(read_table(spark, data_dir, WEATHER_READINGS))
    ).withColumns(
        {
            "place_name_norm": parse_filename_geography(file_name("file_path"))[
                "place_name_norm"
            ],
            "lat_tile": tile("lat"),
            "lon_tile": tile("lon"),
        }
    )
    table_name = f"{layers.WEATHER_SHARDS.name}_by_{layout}"
    spec = replace(
        layers.WEATHER_SHARDS, name=table_name, sort_by=SHARD_LAYOUTS[layout]
    )
    warehouse = Warehouse(spark, output_dir)
    shards_table = warehouse.table(spec)
    shards_table.append_new(readings_df)
    columns = (
        "reading_id",
        "file_path",
        "place_name_norm",
        "lat",
        "lon",
        "lat_tile",
        "lon_tile",
        "date_utc",
        "year",
        "month",
    )
    return spark.table(publish_view(warehouse, shards_table, columns, view))


JOBS = (
    type_price_reports,
    price_version_history,
    latest_prices,
    latest_trades,
    latest_weather,
    prices_as_known,
    revision_activity,
    weather_forecast_errors,
    apply_price_revisions,
    write_weather_shards,
)
