"""Tests that records from a replaced file are retracted, so a rerun matches a fresh run."""

import json
from datetime import date, timedelta

import pytest

from mandicast.plans import parsing, registry, reloading
from mandicast.plans.gold_sql import GOLD_FEATURES
from mandicast.plans.replacements import get_replaced_files
from mandicast.sources.layers import BRONZE_FUTURES_ROWS
from mandicast.sources.storage import Warehouse
from tests.brute_force import files as slow_files
from tests.stored import list_layer_files
from tests.support import assert_same_rows, parse_utc, stopping_before, write_tables

AUGUST = date(2025, 8, 1)
MARKET = {
    "market_id": "m",
    "market_name": "Mapusa",
    "state_name": "Goa",
    "lat": 15.5,
    "lon": 73.8,
}


def trade(crop, price, day=7):
    base_record = {
        "state": "GOA",
        "apmc": "MAPUSA",
        "commodity": crop,
        "Commodity_Uom": "quintal",
    }
    return base_record | {"created_at": f"2025-08-{day:02}", "modal_price": price}


def make_trade_file(name, month, *trades):
    content = "".join(f"{json.dumps(record)}\n" for record in trades).encode()
    path = f"/landing/trades/c/{name}.jsonl"
    modified_at = parse_utc(f"2025-{month:02}-01")
    return {"file_path": path, "modified_at": modified_at, "file_bytes": content}


def make_trade_response(response_id, collector_id, day, *trades):
    metadata = {
        "response_id": response_id,
        "collector_id": collector_id,
        "fetched_at": parse_utc(f"2025-09-{response_id:02}"),
    }
    response = {"http_status": 200, "body": json.dumps({"data": trades})}
    return (
        metadata
        | response
        | {
            "page_kind": "trade_day",
            "url": f"https://trades.example/?fromDate=2025-08-{day:02}",
        }
    )


def make_weather_response(request_id, mode, *temperatures):
    start = int(parse_utc("2025-08-01").timestamp())
    request = {
        "request_id": request_id,
        "fetched_at": parse_utc(f"2025-09-{request_id:02}"),
        "fetch_mode": mode,
    }
    request |= {"location_key": "in_goa_north_mapusa_15.5_73.8_ab", "time_zone": "UTC"}
    request |= {"start_date": AUGUST, "end_date": AUGUST + timedelta(30)}
    response = {
        "time_start": start,
        "time_end": start + 86400 * len(temperatures),
        "interval_s": 86400,
    }
    return request | response | {"daily_values": [list(temperatures)]}


@pytest.fixture
def loads(tmp_path):
    """Write input tables from before and after responses with fewer records arrive for a trade day and weather shard."""
    trades = [
        make_trade_response(1, 2, 7, trade("GRAM", 30)),
        make_trade_response(
            2, 1, 7, trade("ONION", 10), trade("WHEAT", 20), trade("GRAM", 31)
        ),
        make_trade_response(
            3, 1, 14, trade("ONION", 15, day=14), trade("WHEAT", 25, day=14)
        ),
        make_trade_response(4, 1, 7, trade("ONION", 12), trade("MAIZE", 40)),
        make_trade_response(5, 1, 14),
    ]
    weather = [
        make_weather_response(1, "forecast", *[1.0] * 8),
        make_weather_response(2, "archive", *[2.0] * 9),
    ]
    weather.append(make_weather_response(3, "archive", *[3.0] * 6))
    return [
        write_tables(
            tmp_path / name,
            markets=[MARKET],
            web_responses=trade_responses,
            weather_responses=weather_responses,
        )
        for name, trade_responses, weather_responses in (
            ("before", trades[:3], weather[:2]),
            ("after", trades, weather),
        )
    ]


def test_rows_reflect_shortened_restored_and_emptied_file_despite_interruptions(
    spark, tmp_path, output_dir
):
    other_file = make_trade_file("other", 1, trade("GRAM", 30))
    original_file = make_trade_file("day", 2, trade("GRAM", 31), trade("ONION", 9, 8))
    shorter_file = make_trade_file("day", 3, trade("WHEAT", 20))
    empty_file = make_trade_file("day", 4)
    steps = [
        (original_file, "bronze_file_status", False),
        (shorter_file, "bronze_sightings", True),
    ]
    steps += [
        (original_file, "bronze_applied_tombstones", True),
        (empty_file, "bronze_trade_rows", True),
    ]
    for i, (file, failing_table, should_resume) in enumerate(steps):
        input_dir = write_tables(tmp_path / str(i), landed_files=[other_file, file])
        with stopping_before(failing_table):
            parsing.parse_trade_files(spark, input_dir, output_dir)
        if should_resume:
            trades_df = parsing.parse_trade_files(spark, input_dir, output_dir)
            assert_same_rows(
                trades_df.drop("record_hash"), slow_files.parse_trade_files(input_dir)
            )

    registry_df = parsing.read_registered_files(Warehouse(spark, output_dir))
    entries = {row.raw_payload.encode(): row for row in registry_df.collect()}
    assert [
        entries[file["file_bytes"]].is_replaced
        for file in (other_file, original_file, shorter_file, empty_file)
    ] == [0, 1, 1, 0]
    assert entries[original_file["file_bytes"]].replaced_by == entries[b""].file_id
    files_before = list_layer_files(output_dir)
    parsing.parse_trade_files(spark, input_dir, output_dir)
    assert list_layer_files(output_dir) == files_before


def test_redelivered_content_is_versioned_by_latest_arrival(
    spark, tmp_path, output_dir
):
    other_file = make_trade_file("other", 3, trade("GRAM", 30))
    for month, price in ((1, 31), (2, 32), (4, 31)):
        landed_files = [other_file, make_trade_file("day", month, trade("GRAM", price))]
        input_dir = write_tables(tmp_path / str(month), landed_files=landed_files)
        trades_df = parsing.parse_trade_files(spark, input_dir, output_dir)
    assert trades_df.filter("is_latest").first().modal_price == 31
    assert_same_rows(
        trades_df.drop("record_hash"), slow_files.parse_trade_files(input_dir)
    )


def test_content_identified_file_stays_active_while_any_copy_exists(
    spark, tmp_path, output_dir
):
    def register_and_count_replaced(*prices):
        landed_files = [
            make_trade_file(f"copy{n}", price, trade("GRAM", price))
            for n, price in enumerate(prices)
        ]
        input_dir = write_tables(tmp_path / str(sum(prices)), landed_files=landed_files)
        registry.register_landed_files(
            spark, input_dir, output_dir, feeds=["trades"], identity_rule="content"
        )
        return get_replaced_files(Warehouse(spark, output_dir)).count()

    assert (
        register_and_count_replaced(1, 1),
        register_and_count_replaced(2, 1),
        register_and_count_replaced(2, 3),
    ) == (0, 0, 1)


def test_replacing_futures_report_retracts_its_rows(spark, tmp_path, output_dir):
    for month, lines in enumerate(
        ["A,2025-08-07\nB,2025-08-07\n", "C,2025-08-08\n"], 1
    ):
        report = {
            "file_path": "/landing/futures/c/report.csv",
            "file_bytes": f"TckrSymb,TradeDay\n{lines}".encode(),
        }
        input_dir = write_tables(
            tmp_path / str(month), landed_files=[make_trade_file("", month) | report]
        )
        futures_df = parsing.load_futures_files(spark, input_dir, output_dir)
    assert [row.ticker_symbol for row in futures_df.collect()] == ["C"]
    changes_df = (
        Warehouse(spark, output_dir).table(BRONZE_FUTURES_ROWS).changes.since(1)
    )
    assert {row.date_utc.day for row in changes_df.collect()} == {7, 8}


def test_record_metadata_cannot_override_version_order(spark, tmp_path):
    spoofed_record = trade("GRAM", 1) | {"_fetched_at_us": 2**52, "_fetch_id": 9}
    input_dir = write_tables(
        tmp_path,
        landed_files=[
            make_trade_file("a", 1, spoofed_record),
            make_trade_file("b", 2, trade("GRAM", 2)),
        ],
    )
    assert (
        parsing.parse_trade_files(spark, input_dir)
        .filter("is_latest")
        .first()
        .modal_price
        == 2
    )


def test_reports_change_type_for_each_current_row(spark, loads, output_dir):
    first_run, second_run, third_run = (
        reloading.withdraw_replaced_records(spark, input_dir, output_dir).collect()
        for input_dir in (*loads, loads[1])
    )
    assert {row.change_type for row in first_run} == {"inserted"} and {
        row.change_type for row in third_run
    } == {"kept"}
    assert {(row.commodity, row.record_date.day): row[7:] for row in second_run} == {
        ("ONION", 7): ("replaced", 2, 4, 1, 12, None),
        ("WHEAT", 7): ("withdrawn", 2, None, None, None, None),
        ("GRAM", 7): ("replaced", 2, 1, 1, 30, None),
        ("MAIZE", 7): ("inserted", None, 4, 1, 40, None),
        ("ONION", 14): ("kept", 3, 3, 1, 15, None),
        ("WHEAT", 14): ("kept", 3, 3, 1, 25, None),
        **{(None, day): ("replaced", 2, 3, 2, None, 3) for day in range(1, 7)},
        **{(None, day): ("replaced", 2, 1, 1, None, 1) for day in (7, 8)},
        (None, 9): ("withdrawn", 2, None, None, None, None),
    }
