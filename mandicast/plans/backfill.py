"""Backfill plans that list the collectors' pending requests, so interrupted downloads can resume.

When given the landing jobs' ``output_dir``, a plan also excludes data already landed there.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mandicast.defaults import ARCHIVE_YEARS, BACKFILL_START, TODAY
from mandicast.functions.paths import LANDING_ROOT
from mandicast.operators import answers, backfill, pages
from mandicast.operators.frames import union_batches
from mandicast.plans.landing import (
    LANDED_BULLETINS,
    read_completed_requests,
    land_price_pages,
    land_weather_months,
)
from mandicast.session import checkpointed, run_concurrently
from mandicast.sources.landing import read_landing
from mandicast.sources.storage import Warehouse
from mandicast.sources.tables import MARKETS, WEB_RESPONSES, read_table


def plan_price_backfill(
    spark: SparkSession,
    data_dir: str,
    start: date = BACKFILL_START,
    end: date = TODAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each collector's missing price pages in a date range, by commodity and day."""
    commodities = pages.option_lists(
        read_table(spark, data_dir, WEB_RESPONSES), ("commodity_list",)
    )
    completed_requests = read_completed_requests(Warehouse(spark, output_dir), data_dir)
    return backfill.find_missing_price_pages(
        commodities, completed_requests, start, end
    )


def plan_weather_backfill(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    archive_years: Sequence[int] = ARCHIVE_YEARS,
    forecast: bool = True,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the missing archive-year and forecast windows for each market with coordinates."""
    windows = [backfill.archive_window(year, today) for year in archive_years]
    if forecast:
        windows.append(backfill.forecast_window(today))
    completed_requests = read_completed_requests(Warehouse(spark, output_dir), data_dir)
    return backfill.find_missing_weather_windows(
        read_table(spark, data_dir, MARKETS), completed_requests, windows
    )


def replan_after_landing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Plan the price and weather downloads, land the responses, and flag remaining requests as ``still_open``."""
    warehouse_root = Warehouse(spark, output_dir).root
    pending_before = checkpointed(
        _get_pending_requests(spark, data_dir, warehouse_root)
    )
    run_concurrently(
        spark,
        *(
            partial(job, spark, data_dir, warehouse_root)
            for job in (land_price_pages, land_weather_months)
        ),
    )
    join_keys = ["feed", "subject", "request_key"]
    pending_after = _get_pending_requests(spark, data_dir, warehouse_root).select(
        *join_keys, lit(True).alias("still_open")
    )
    return pending_before.join(pending_after, join_keys, "left").fillna(
        {"still_open": False}
    )


def plan_bulletin_backfill(
    spark: SparkSession,
    data_dir: str,
    start: date = BACKFILL_START,
    end: date = TODAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the (district, day) pairs in a date range with no landed bulletin. Raises if the range is reversed."""
    responses = read_table(spark, data_dir, WEB_RESPONSES)
    districts = pages.option_lists(responses, ("bulletin_districts",))
    fetched_df = answers.select_valid_bulletins(
        answers.parse_bulletin_responses(responses)
    )
    landed_df = union_batches(
        [fetched_df, Warehouse(spark, output_dir).table(LANDED_BULLETINS).read()]
    )
    return backfill.find_missing_bulletins(districts, landed_df, start, end)


def plan_feed_backfill(
    spark: SparkSession, data_dir: str, start: date = BACKFILL_START, end: date = TODAY
) -> DataFrame:
    """Return the days in a date range for which a collector is missing a trade or futures file."""
    feed_dirs = (f"{LANDING_ROOT}{feed}/" for feed in backfill.DAILY_FILE_SUFFIXES)
    files = union_batches(
        read_landing(spark, data_dir, feed_dir) for feed_dir in feed_dirs
    )
    return backfill.find_missing_feed_days(files, start, end)


def _get_pending_requests(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    price_requests = plan_price_backfill(
        spark, data_dir, output_dir=output_dir
    ).selectExpr(
        "'prices'",
        "string(collector_id)",
        "concat(commodity_code, '/', file_day)",
        "file_day",
        "file_day AS end_date",
    )
    weather_requests = plan_weather_backfill(
        spark, data_dir, output_dir=output_dir
    ).selectExpr(
        "'weather' AS feed",
        "market_id AS subject",
        "ledger_key AS request_key",
        "start_date",
        "end_date",
    )
    return weather_requests.union(price_requests)


JOBS = (
    plan_price_backfill,
    plan_weather_backfill,
    replan_after_landing,
    plan_bulletin_backfill,
    plan_feed_backfill,
)
