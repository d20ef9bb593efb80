"""Tests that streaming output matches batch output despite out-of-order data, duplicates, failures and restarts."""

import os
from functools import partial
from random import Random

import pytest

from mandicast.feeds import JSON_FEEDS
from mandicast.plans import gold_sql, history_sql
from mandicast.streaming import prices, weather
from tests.brute_force import files as slow_files
from tests.brute_force.rules import pick
from tests.support import (
    assert_same_rows,
    parse_utc,
    run_duckdb_query,
    stopping_before,
    table_rows,
    write_table,
)

REGISTRY_COLUMNS = (
    "file_path file_id feed size_bytes year month data_format payload_state row_count"
)


@pytest.fixture
def roughly(spark, awkward_dir, tmp_path, output_dir):
    """Return a function that streams a table as out-of-order, overlapping and backdated micro-batches.

    The last batch is small, and one failure is injected to force a restart.
    """

    def run_stream(job, table, failing_table):
        rows = table_rows(awkward_dir, table)
        input_dir = tmp_path / "inbox"
        Random(1).shuffle(rows)
        run_job = partial(
            job, spark, str(input_dir), output_dir=output_dir, files_per_batch=1
        )
        small_batch = rows[: len(rows) // 20]
        rows = rows[len(rows) // 20 :]
        write_table(input_dir / "1.parquet", table, rows[::2] + rows[:10])
        with stopping_before(failing_table):
            run_job()
        write_table(input_dir / "2.parquet", table, rows[1::2] + rows[:10])
        os.utime(input_dir / "2.parquet", (parse_utc("2020-01-01").timestamp(),) * 2)
        write_table(input_dir / "3.parquet", table, small_batch)
        return run_job()

    return run_stream


def test_price_history_matches_batch(roughly, awkward_dir):
    actual_df = roughly(
        prices.stream_price_revisions, "price_reports", "bronze_price_history"
    )
    assert_same_rows(
        actual_df, run_duckdb_query(awkward_dir, history_sql.PRICE_HISTORY)
    )


def test_price_labels_match_batch(roughly, awkward_dir):
    job = partial(prices.stream_price_labels, data_dir=awkward_dir)
    assert_same_rows(
        roughly(job, "price_reports", "gold_price_labels"),
        run_duckdb_query(awkward_dir, gold_sql.PRICE_LABELS),
    )


def test_current_weather_matches_batch(roughly, awkward_dir):
    actual_df = roughly(
        weather.stream_latest_weather, "weather_readings", "bronze_current_weather"
    )
    assert_same_rows(
        actual_df, run_duckdb_query(awkward_dir, history_sql.LATEST_WEATHER)
    )


def get_bronze_versions(data_dir):
    columns = (
        "file_path source_row_number file_id row_id version is_latest superseded_by"
    )
    parsers = (
        slow_files.parse_price_files,
        slow_files.parse_trade_files,
        slow_files.parse_weather_files,
    )
    versions = [
        pick(row, columns)
        | {"feed": feed, "record_date": row.get("reported_date") or row["date_utc"]}
        for feed, parse in zip(JSON_FEEDS, parsers)
        for row in parse(data_dir)
    ]
    placeholder_row = dict.fromkeys(versions[0]) | {"source_row_number": 0}
    versioned_file_ids = {row["file_id"] for row in versions}
    unversioned_files = (
        file
        for file in slow_files.read_file_payloads(data_dir)
        if file["file_id"] not in versioned_file_ids
    )
    return versions + [
        placeholder_row | pick(file, "file_path feed file_id")
        for file in unversioned_files
    ]


def test_retracted_price_deletes_row_and_clears_earlier_label(
    spark, awkward_dir, tmp_path, output_dir
):
    base_row = {
        "state_name": "Goa",
        "market_name": "Nodistrict",
        "commodity_name": "Onion",
        "landed_at": parse_utc("2025-09-01"),
    }

    def ingest_and_collect_labels(*reports):
        rows = [
            dict(base_row, report_id=report_id, reported_date=day, modal_price=price)
            for report_id, day, price in reports
        ]
        write_table(
            tmp_path / "inbox" / f"{reports[0][0]}.parquet", "price_reports", rows
        )
        labels_df = prices.stream_price_labels(
            spark, str(tmp_path / "inbox"), awkward_dir, output_dir
        )
        return (
            labels_df.orderBy("date_utc")
            .select("price_t", "target_pct_change_7d")
            .collect()
        )

    assert ingest_and_collect_labels(
        (1, "2025-07-28", "100"), (2, "2025-08-04", "150")
    ) == [(100, 0.5), (150, None)]
    assert ingest_and_collect_labels((3, "2025-08-04", "NA")) == [(100, None)]
