"""Streaming jobs that update the price history and price labels from reports that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mandicast.functions.text import place_key
from mandicast.operators.features import HORIZON_DAYS, price_labels
from mandicast.operators.prices import match_prices, modal_prices
from mandicast.operators.reports import current_prices
from mandicast.plans.history import validate_price_reports, merge_price_reports
from mandicast.plans.incremental import merge_batch
from mandicast.sources import layers
from mandicast.sources.storage import Warehouse
from mandicast.sources.tables import MARKETS, PRICE_REPORTS, read_stream, read_table
from mandicast.streaming.batches import run_batches


def stream_price_revisions(
    spark: SparkSession,
    inbox: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge price reports streamed from ``inbox`` into the price history table and return the table."""
    warehouse = Warehouse(spark, output_dir)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        merge_price_reports(warehouse, batch_df)

    reports = read_stream(spark, inbox, PRICE_REPORTS, files_per_batch)
    run_batches(reports, "report_id", process_batch, warehouse, "price_history", every)
    return warehouse.table(layers.PRICE_HISTORY).read()


def stream_price_labels(
    spark: SparkSession,
    inbox: str,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the 7-day labels table from price reports streamed from ``inbox`` and return the table.

    ``data_dir`` contains the ``markets`` table, which is treated as static.
    """
    warehouse = Warehouse(spark, output_dir)
    markets = read_table(spark, data_dir, MARKETS)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        update_labels(warehouse, batch_df, markets)

    reports = read_stream(spark, inbox, PRICE_REPORTS, files_per_batch)
    run_batches(reports, "report_id", process_batch, warehouse, "price_labels", every)
    return warehouse.table(layers.PRICE_LABELS).read()


def update_labels(
    warehouse: Warehouse, raw_reports: DataFrame, markets: DataFrame
) -> None:
    """Merge raw reports into the modal prices table and recompute the affected labels.

    A report affects the labels for its own date and for 7 days earlier. Recomputing the labels for a date
    in turn requires the prices from 7 days later.
    """
    log_table, modal_table, labels_table = map(
        warehouse.table,
        (layers.LABEL_REPORT_LOG, layers.MODAL_PRICES, layers.PRICE_LABELS),
    )
    updated_days = merge_batch(
        validate_price_reports(warehouse, raw_reports),
        log_table,
        modal_table,
        lambda log_df: modal_prices(match_prices(current_prices(log_df), markets)),
        key=(place_key("commodity_name"), "reported_date"),
        derived_key=("crop_id", "date_utc"),
        day="reported_date",
        by_day=True,
    )
    stale_days = layers.with_shifted_days(updated_days, -HORIZON_DAYS)
    updated_labels = price_labels(
        modal_table.read(layers.with_shifted_days(stale_days, HORIZON_DAYS))
    )
    labels_table.replace(
        labels_table.rows_within(updated_labels, stale_days), stale_days
    )


JOBS = (stream_price_revisions, stream_price_labels)
