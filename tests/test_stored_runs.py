"""Tests for ingesting responses, archives and oversize files, and for jobs that inspect the stored output."""

from pathlib import Path

import pytest

from mandicast.feeds import JSON_FEEDS
from mandicast.plans import parsing
from mandicast.plans.gold_sql import GOLD_FEATURES
from mandicast.sources.storage import Warehouse
from tests.brute_force import files as slow_files
from tests.brute_force import pages as slow_pages
from tests.stored import list_layer_files
from tests.support import (
    assert_same_rows,
    parse_utc,
    collect_rows,
    stopping_before,
    table_rows,
    write_tables,
)

PARSED = dict(
    zip(
        JSON_FEEDS,
        (
            slow_files.parse_price_files,
            slow_files.parse_trade_files,
            slow_files.parse_weather_files,
        ),
    )
)


def write_tables_from_responses(data_dir, target_dir):
    page_fetch_times = {
        row["response_id"]: row["fetched_at"]
        for row in table_rows(data_dir, "web_responses")
    }
    weather_fetch_times = {
        row["request_id"]: row["fetched_at"]
        for row in table_rows(data_dir, "weather_responses")
    }

    def build_reports(rows, id_col, fetch_times, fetch_id_col, order_col):
        sorted_rows = sorted(rows, key=lambda row: (row[fetch_id_col], row[order_col]))
        return [
            row | {id_col: i, "landed_at": fetch_times[row[fetch_id_col]]}
            for i, row in enumerate(sorted_rows)
        ]

    daily_readings = (
        row
        | slow_files.parse_geography(row["shard_path"].split("/")[-1])
        | {"file_path": row["shard_path"], "reading_date": str(row["local_date"])}
        for row in slow_pages.land_weather_months(data_dir)
    )
    tables = {
        "price_reports": build_reports(
            slow_pages.land_price_pages(data_dir),
            "report_id",
            page_fetch_times,
            "response_id",
            "row_no",
        ),
        "trade_reports": build_reports(
            slow_pages.land_trade_days(data_dir),
            "trade_id",
            page_fetch_times,
            "response_id",
            "record_no",
        ),
        "weather_readings": build_reports(
            daily_readings,
            "reading_id",
            weather_fetch_times,
            "request_id",
            "local_date",
        ),
    }
    return write_tables(
        target_dir, markets=table_rows(data_dir, "markets"), **tables
    ), sum(map(len, tables.values()))


def test_archives_are_loaded_into_bronze_exactly_once(spark, data_dir, output_dir):
    with stopping_before("bronze_file_status"):
        parsing.load_futures_archives(spark, data_dir, output_dir)
    loaded_rows = collect_rows(
        parsing.load_futures_archives(spark, data_dir, output_dir)
    )
    assert_same_rows(
        parsing.load_futures_archives(spark, data_dir, output_dir), loaded_rows
    )

    expected = [
        {name: row[name] for name in row if name != "member_name"}
        for row in slow_files.unpack_futures_archives(data_dir)
    ]
    assert_same_rows(
        [
            {name: row[name] for name in expected[0]}
            for row in loaded_rows
            if row["row_id"]
        ],
        expected,
    )
    archives = [
        file
        for file in slow_files.landed(data_dir, "/landing/futures/")
        if file["file_path"].lower().endswith(".zip")
    ]
    assert {row["file_path"]: row["run_no"] for row in loaded_rows} == {
        file["file_path"]: 1 + (file["modified_at"] >= parse_utc("2025-10-15"))
        for file in archives
    }
    paths_with_nulls = {
        row["file_path"]
        for row in expected
        if None in (row["price_value"], row["date_utc"])
    }
    for row in loaded_rows:
        assert (
            (row["record_index"] == -1)
            == (row["parse_error"] is not None)
            == (row["row_id"] is None)
        )
        assert row["parse_status"] == (
            "ERROR"
            if row["parse_error"]
            else "PARSED" + "_WITH_WARNINGS" * (row["file_path"] in paths_with_nulls)
        )


def test_oversize_file_recovery_matches_history_without_size_limit(
    spark, data_dir, output_dir
):
    parsing.recover_oversize_files(spark, data_dir, output_dir)
    files_before = list_layer_files(output_dir)
    warehouse = Warehouse(spark, output_dir)
    outcomes_df = parsing.recover_oversize_files(spark, data_dir, output_dir)
    versions = {}
    assert {
        file
        for file in list_layer_files(output_dir) ^ files_before
        if "status" not in str(file)
    } == set()
    for feed, (_, spec) in parsing.FEED_TABLES.items():
        rows = PARSED[feed](data_dir)
        assert_same_rows(warehouse.table(spec).read().select(*rows[0]), rows)
        versions |= {(row["file_path"], row["source_row_number"]): row for row in rows}

    oversize_paths = {
        file["file_path"]
        for file in slow_files.read_file_payloads(data_dir)
        if file["size_bytes"] > 4000
    }
    quarantined_keys = {
        (row["file_path"], row["item_index"] + 1)
        for row in slow_files.quarantine_records(data_dir)
        if row["reason"] != "broken_line"
    }
    expected = []
    for record in (
        record
        for record in slow_files.explode_payloads(data_dir)
        if record["file_path"] in oversize_paths
    ):
        record_key = record["file_path"], record["source_row_number"]
        row = versions.get(record_key, {})
        outcome = (
            "rejected"
            if record_key in quarantined_keys
            else {None: "skipped", 1: "inserted"}.get(row.get("version"), "updated")
        )
        expected.append(
            (
                *record_key,
                record["feed"],
                outcome,
                *map(row.get, ("row_id", "version", "is_latest")),
            )
        )
    assert len({row[3] for row in expected}) == 4
    assert sorted(outcomes_df.collect()) == sorted(expected)
    assert parsing.read_registered_files(warehouse).filter(
        "raw_payload LIKE '[PAYLOAD_TOO_LARGE%'"
    ).count() == len(oversize_paths)
