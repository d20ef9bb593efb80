"""Jobs that land fetched API responses and then reconcile the resulting files and bronze tables."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, regexp_extract

from mandicast.defaults import BACKFILL_START, TODAY
from mandicast.feeds import PRICES, TRADES, WEATHER
from mandicast.functions.numbers import price_number
from mandicast.functions.paths import LANDING_ROOT
from mandicast.operators.frames import union_batches
from mandicast.operators.withdrawals import get_current_records, diff_records
from mandicast.plans import landing
from mandicast.plans.backfill import plan_feed_backfill
from mandicast.plans.files import read_daily_items, read_feeds
from mandicast.plans.parsing import read_latest_rows, parse_files
from mandicast.plans.registry import register_files
from mandicast.session import checkpointed, run_concurrently
from mandicast.sources.storage import Warehouse, new_run_id

# Feeds where a newer response overwrites the file written for an earlier one.
OVERWRITTEN_FEEDS = (TRADES.name, WEATHER.name)


def load_overwritten_feeds(warehouse: Warehouse, run_id: str) -> None:
    """Register and parse the daily trade files and weather shards landed in the warehouse."""
    register_files(
        warehouse,
        read_feeds(warehouse.spark, warehouse.root, OVERWRITTEN_FEEDS),
        run_id,
        OVERWRITTEN_FEEDS,
    )
    parse_files(warehouse, run_id, OVERWRITTEN_FEEDS, by_fetch_time=True)


def withdraw_replaced_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Land and load the latest trade and weather responses, and return a before/after diff of current bronze rows.

    Records from overwritten files are treated as if they never landed. Each row is ``withdrawn``, ``replaced`` (by a
    row from another response, possibly an older one in another file), ``kept`` or ``inserted``. Bronze then matches
    a full reload.
    """
    warehouse = Warehouse(spark, output_dir)

    def take_snapshot() -> DataFrame:
        return checkpointed(
            get_current_records(
                *(read_latest_rows(warehouse, feed) for feed in OVERWRITTEN_FEEDS)
            )
        )

    jobs = (landing.land_trade_days, landing.land_weather_months)
    before, *_ = run_concurrently(
        spark,
        take_snapshot,
        *(partial(job, spark, data_dir, warehouse.root) for job in jobs),
    )
    load_overwritten_feeds(warehouse, run_id or new_run_id())
    return diff_records(before, take_snapshot())


def reconcile_landed_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    read_start: date | None = None,
    read_end: date | None = None,
    plan_start: date = BACKFILL_START,
    plan_end: date = TODAY,
) -> DataFrame:
    """Land prices and trades as daily files, and return each file's record count along with the missing trade days.

    Files from ``read_start`` to ``read_end`` are read back (all by default). Every trade collector is expected to
    have files from ``plan_start`` to ``plan_end``.
    """
    volume = Warehouse(spark, output_dir).root
    fields = col("fields")

    def land_and_summarize(feed: str) -> DataFrame:
        (landing.land_price_pages if feed == PRICES.name else landing.land_trade_days)(
            spark, data_dir, volume
        )
        by_file = read_daily_items(spark, volume, feed, read_start, read_end).groupBy(
            "feed", "file_path", "file_day"
        )
        max_price = F.max(price_number(fields["modal_price"])).alias("max_modal_price")
        return by_file.agg(
            lit("landed").alias("day_status"),
            count(fields).alias("n_records"),
            max_price,
        )

    summaries = run_concurrently(
        spark,
        partial(land_and_summarize, PRICES.name),
        partial(land_and_summarize, TRADES.name),
    )
    missing = (
        plan_feed_backfill(spark, volume, plan_start, plan_end)
        .filter(col("feed") == TRADES.name)
        .selectExpr(
            "feed",
            "target_path AS file_path",
            "file_day",
            "'missing' AS day_status",
            "0L AS n_records",
        )
    )
    path_pattern = f"^{LANDING_ROOT}[^/]+/{landing.COLLECTOR_PREFIX}?([^/]*)/(.*)"
    collector, day_path = (
        regexp_extract("file_path", path_pattern, group) for group in (1, 2)
    )
    return union_batches([*summaries, missing]).select(
        "feed",
        collector.try_cast("bigint").alias("collector_id"),
        "file_day",
        day_path.alias("day_path"),
        "day_status",
        "n_records",
        "max_modal_price",
    )


JOBS = (withdraw_replaced_records, reconcile_landed_days)
