"""Tests for landing job output, including interrupted runs and reruns, and for the backfill planners."""

import gzip
import json
from datetime import date
from pathlib import Path

import pytest

from mandicast.feeds import TRADES, WEATHER_MEASURES
from mandicast.operators.answers import TRADE_FIELDS
from mandicast.plans import backfill, extracts, files, landing
from mandicast.sources.storage import Warehouse
from tests.brute_force import files as slow_files
from tests.brute_force import pages as slow_pages
from tests.support import (
    assert_same_rows,
    parse_utc,
    read_latest_json_rows,
    stopping_before,
    table_rows,
    write_tables,
)


def read_landed_records(output_dir, feed):
    """Yield (path, record) for each landed record of a feed, with paths relative to the feed directory."""
    feed_dir = Path(output_dir, "landing", feed)
    for path in sorted(filter(Path.is_file, feed_dir.rglob("*"))):
        content = path.read_bytes()
        records = (
            map(json.loads, gzip.decompress(content).splitlines())
            if path.suffix == ".gz"
            else json.loads(content)
        )
        yield from ((str(path.relative_to(feed_dir)), record) for record in records)


def make_trade_response(response_id, collector_id, *market_names):
    return {
        "response_id": response_id,
        "collector_id": collector_id,
        "page_kind": "trade_day",
        "url": "https://trades.example/?fromDate=2025-08-07",
        "fetched_at": parse_utc("2025-08-08"),
        "http_status": 200,
        "body": json.dumps(
            {"data": [{"apmc": market_name} for market_name in market_names]}
        ),
    }


def make_weather_response(request_id, start_date, end_date, mode="archive"):
    return {
        "request_id": request_id,
        "fetched_at": parse_utc("2025-09-01"),
        "location_key": "in_goa",
        "fetch_mode": mode,
        "time_zone": "UTC",
        "start_date": start_date,
        "end_date": end_date,
        "time_start": 0,
        "time_end": 2_000_000_000,
        "interval_s": 86400,
        "daily_values": [],
    }


def test_price_pages_land_exactly_once_after_interruption(spark, small_dir, output_dir):
    with stopping_before("fetch_ledger"):
        landing.land_price_pages(spark, small_dir, output_dir)
    expected = slow_pages.land_price_pages(small_dir)
    for _ in range(2):
        assert_same_rows(
            landing.land_price_pages(spark, small_dir, output_dir), expected
        )

    paths = list(Path(output_dir, "landing", "prices").glob("*/*/*/*.jsonl.gz"))
    assert {"/".join(path.parts[-4:]) for path in paths} == {
        f"c{row['collector_id']}/{row['file_day']:%Y/%b/%F}.jsonl.gz"
        for row in expected
    }
    assert sum(
        len(gzip.decompress(path.read_bytes()).splitlines()) for path in paths
    ) == len(expected)
    assert spark.read.parquet(f"{output_dir}/fetch_ledger").count() == len(
        {row["response_id"] for row in expected}
    )
    assert all(
        row["problem"]
        for row in read_latest_json_rows(output_dir, "reports", "bad_price_pages")
    )


def test_only_newer_nonempty_response_overwrites_collector_day(
    spark, tmp_path, output_dir
):
    batches = [
        [
            make_trade_response(5, 1, "old", "gone"),
            make_trade_response(6, 2, "kept"),
            make_trade_response(7, 3, "stays"),
        ],
        [
            make_trade_response(8, 1, "new"),
            make_trade_response(9, 2),
            make_trade_response(1, 3, "stale"),
        ],
    ]
    for i, responses in enumerate(batches):
        landing.land_trade_days(
            spark, write_tables(tmp_path / str(i), web_responses=responses), output_dir
        )
    assert [
        (path, record["apmc"])
        for path, record in read_landed_records(output_dir, "trades")
    ] == [
        (f"c{collector_id}/2025/Aug/2025-08-07.jsonl.gz", market_name)
        for collector_id, market_name in enumerate(["new", "kept", "stays"], 1)
    ]
    assert [
        row["response_id"]
        for row in read_latest_json_rows(output_dir, "reports", "empty_trade_answers")
    ] == [9]


def test_weather_response_overwrites_only_affected_shards(spark, tmp_path, output_dir):
    july, august = date(2025, 7, 31), date(2025, 8, 2)
    batches = [
        [
            make_weather_response(1, july, august),
            make_weather_response(2, august, august, "forecast"),
        ],
        [
            make_weather_response(3, august, august),
            make_weather_response(4, august, july),
        ],
    ]
    for i, responses in enumerate(batches):
        input_dir = write_tables(tmp_path / str(i), weather_responses=responses)
        landing.land_weather_months(spark, input_dir, output_dir)
    warehouse = Warehouse(spark, output_dir)
    assert [
        (path, record["_fetch_id"], record["date"])
        for path, record in read_landed_records(output_dir, "weather")
    ] == [
        ("2025/Aug/in_goa.json", 3, "2025-08-02"),
        ("2025/Aug/in_goa_forecast.json", 2, "2025-08-02"),
        ("2025/Jul/in_goa.json", 1, "2025-07-31"),
    ]
    assert {
        row.request_id
        for row in warehouse.table(landing.WEATHER_LEDGER).read().collect()
    } == {1, 2, 3}


@pytest.mark.parametrize(
    ("job", "feed", "fields"),
    [
        (
            landing.land_trade_days,
            "trades",
            {"response_id": "_fetch_id"}
            | {name: TRADES.field(name) for name in TRADE_FIELDS},
        ),
        (
            landing.land_weather_months,
            "weather",
            {"request_id": "_fetch_id"} | {name: name for name in WEATHER_MEASURES},
        ),
    ],
)
def test_landed_records_round_trip_after_rerun(
    spark, awkward_dir, output_dir, job, feed, fields
):
    for _ in range(2):
        job(spark, awkward_dir, output_dir)
    actual = [
        {name: record[field] for name, field in fields.items()}
        for _, record in read_landed_records(output_dir, feed)
    ]
    assert_same_rows(
        actual,
        [
            {name: row[name] for name in fields}
            for row in getattr(slow_pages, job.__name__)(awkward_dir)
        ],
    )


def test_land_bulletins_is_idempotent(spark, awkward_dir, output_dir):
    landing.land_bulletins(spark, awkward_dir, output_dir)
    assert_same_rows(
        landing.land_bulletins(spark, awkward_dir, output_dir),
        slow_pages.land_bulletins(awkward_dir),
    )


def test_location_key_sanitization_blocks_path_traversal_and_keeps_coordinates(
    spark, tmp_path, output_dir
):
    response = make_weather_response(
        1, date(2025, 8, 2), date(2025, 8, 2), "forecast"
    ) | {"location_key": "../../1.5/a b_15.5_-73.25"}
    landing.land_weather_months(
        spark,
        write_tables(tmp_path / "tables", weather_responses=[response]),
        output_dir,
    )
    ((path, _),) = read_landed_records(output_dir, "weather")
    assert (
        path.startswith("2025/Aug/")
        and path.endswith("_15.5_-73.25_forecast.json")
        and path.count("/") == 2
    )


def test_replan_excludes_exactly_the_landed_requests(spark, sample_dir, output_dir):
    responses = {
        row["response_id"]: row for row in table_rows(sample_dir, "web_responses")
    }
    pages = [
        responses[response_id]
        for response_id in {
            row["response_id"] for row in slow_pages.land_price_pages(sample_dir)
        }
    ]
    requests = (
        (page["collector_id"], slow_pages.parameters(page["url"])) for page in pages
    )
    completed_keys = {
        (collector_id, params.get("Tx_Commodity"), params["DateFrom"])
        for collector_id, params in requests
        if params["DateFrom"] == params.get("DateTo")
    }
    prices = [
        ("prices", str(row["collector_id"]), f"{row['commodity_code']}/{day}", day, day)
        + (
            (row["collector_id"], row["commodity_code"], f"{day:%d-%b-%Y}")
            not in completed_keys,
        )
        for row in slow_pages.plan_price_backfill(sample_dir)
        for day in [row["file_day"]]
    ]
    completed_keys = {
        f"{row['location_key']}.json:{start if row['fetch_mode'] == 'forecast' else start.year}:{row['fetch_mode']}"
        for row in table_rows(sample_dir, "weather_responses")
        for start in [row["start_date"]]
        if row["daily_values"] is not None and row["time_start"] < row["time_end"]
    }
    weather = [
        (
            "weather",
            row["market_id"],
            row["ledger_key"],
            row["start_date"],
            row["end_date"],
            row["ledger_key"] not in completed_keys,
        )
        for row in slow_pages.plan_weather_backfill(sample_dir)
    ]
    assert {row[-1] for row in prices + weather} == {True, False}
    assert sorted(
        backfill.replan_after_landing(spark, sample_dir, output_dir).collect()
    ) == sorted(prices + weather)
    rerun_rows = backfill.replan_after_landing(spark, sample_dir, output_dir).collect()
    assert sorted(rerun_rows) == sorted(row for row in prices + weather if row[-1])


def test_backfill_plan_is_empty_after_fetching_planned_pages(
    spark, awkward_dir, tmp_path
):
    planned = backfill.plan_price_backfill(spark, awkward_dir).collect()
    fetched = [
        {"collector_id": row.collector_id, "entry_text": row.request_url}
        for row in planned
    ]
    ledger, responses = (
        table_rows(awkward_dir, name) for name in ("fetch_ledger", "web_responses")
    )
    input_dir = write_tables(
        tmp_path, web_responses=responses, fetch_ledger=ledger + fetched
    )
    assert planned and backfill.plan_price_backfill(spark, input_dir).isEmpty()


def test_reversed_ranges_and_future_years_return_empty_or_raise(spark, small_dir):
    reversed_range = {"start": date(2025, 10, 2), "end": date(2025, 10, 1)}
    for job in (
        backfill.plan_price_backfill,
        backfill.plan_feed_backfill,
        files.read_date_range,
    ):
        assert job(spark, small_dir, **reversed_range).isEmpty()
    assert backfill.plan_weather_backfill(
        spark, small_dir, archive_years=[2026], forecast=False
    ).isEmpty()
    with pytest.raises(ValueError, match="after its end"):
        backfill.plan_bulletin_backfill(spark, small_dir, **reversed_range)


def test_merge_skips_conflicts_by_default_and_stores_contents(
    spark, awkward_dir, output_dir
):
    files.merge_mirror(spark, awkward_dir, output_dir)
    expected = {
        file["file_path"].removeprefix(root): file["file_bytes"]
        for root in ("/mirror/", "/landing/")
        for file in slow_files.landed(awkward_dir, root)
    }
    merged_df = Warehouse(spark, output_dir).table(files.MERGED_TREES).read()
    assert dict(merged_df.select("rel_path", "file_bytes").collect()) == expected
    counts = {
        row["action"]: row["count"]
        for row in read_latest_json_rows(output_dir, "reports", "merge_actions")
    }
    assert (counts["skipped"], counts["copied"]) == (4, 1)
    with pytest.raises(ValueError, match="unknown merge mode"):
        files.merge_mirror(spark, awkward_dir, mode="newest")


def test_jsonl_export_preserves_record_order(spark, tmp_path, output_dir):
    document = json.dumps({"data": list(range(50, 0, -1))}, indent=2).encode()
    file = {
        "file_path": "/landing/exports/a.json",
        "modified_at": parse_utc("2025-01-01"),
        "file_bytes": document,
    }
    files.convert_json_to_jsonl(
        spark, write_tables(tmp_path, landed_files=[file]), output_dir
    )
    assert read_latest_json_rows(output_dir, "exports", "records") == list(
        range(50, 0, -1)
    )


def test_grid_records_are_exported_by_header(spark, tmp_path, output_dir):
    grid = {
        "doc_id": 1,
        "page_no": 2,
        "table_no": 1,
        "cells": [["a", "b", "a"], ["1", None, "3"]],
    }
    extracts.grids_to_records(
        spark, write_tables(tmp_path, bulletin_grids=[grid]), output_dir, min_width=3
    )
    assert [
        row["record"]
        for row in read_latest_json_rows(output_dir, "exports", "grid_records")
    ] == [{"a": "1", "b": None}]


@pytest.mark.parametrize(
    ("job", "report", "column", "expected"),
    [
        (
            files.read_date_range,
            "unreadable_price_files",
            "payload_state",
            {"read_error"},
        ),
        (
            extracts.extract_bulletin_weather,
            "bulletins_without_grid",
            "problem",
            {"no_grid", "empty_grid"},
        ),
        (
            files.unpack_futures_archives,
            "bad_futures_archives",
            "problem",
            {"unreadable_archive", "no_report", "invalid_utf8"},
        ),
    ],
)
def test_unreadable_inputs_are_reported(
    spark, awkward_dir, output_dir, job, report, column, expected
):
    job(spark, awkward_dir, output_dir)
    assert {
        row[column] for row in read_latest_json_rows(output_dir, "reports", report)
    } == expected
