"""Streaming job that updates the current weather table from forecasts, observations and reloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mandicast.operators.reports import (
    WEATHER_KEY,
    current_weather,
    parse_weather_readings,
)
from mandicast.plans.incremental import merge_batch
from mandicast.sources.layers import CURRENT_WEATHER, WEATHER_READING_LOG
from mandicast.sources.storage import Warehouse
from mandicast.sources.tables import WEATHER_READINGS, read_stream
from mandicast.streaming.batches import run_batches


def stream_latest_weather(
    spark: SparkSession,
    inbox: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert readings streamed from ``inbox`` into the current weather table and return the table.

    Readings are ordered by landing time rather than delivery order, so a late-arriving forecast
    can't overwrite an observation.
    """
    warehouse = Warehouse(spark, output_dir)
    log_table = warehouse.table(WEATHER_READING_LOG)
    current_table = warehouse.table(CURRENT_WEATHER)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        merge_batch(
            batch_df,
            log_table,
            current_table,
            current_weather,
            WEATHER_KEY,
            by_day=True,
        )

    readings = parse_weather_readings(
        read_stream(spark, inbox, WEATHER_READINGS, files_per_batch)
    )
    run_batches(
        readings, "reading_id", process_batch, warehouse, "current_weather", every
    )
    return current_table.read()


JOBS = (stream_latest_weather,)
