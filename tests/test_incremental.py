"""Tests that layer tables end up the same whether loads are incremental, rerun or interrupted."""

import json
from collections import Counter

import pytest
from mandicast.operators.bronze_rows import ROW_COUNT_COLUMNS
from mandicast.plans import gold, history, parsing, registry, silver
from mandicast.plans.gold_sql import GOLD_FEATURES
from mandicast.plans.history_sql import MERGE_OUTCOMES, PRICE_HISTORY
from mandicast.plans.silver_sql import SILVER_PRICES
from mandicast.sources import layers
from mandicast.sources.storage import BUCKETS_SETTING, Warehouse
from tests.brute_force import files as slow_files
from tests.stored import list_data_files, partitions_read, partitions_written
from tests.support import (
    assert_same_rows,
    parse_utc,
    configured,
    read_latest_json_rows,
    collect_rows,
    run_duckdb_query,
    stopping_before,
    table_rows,
    write_tables,
)


@pytest.mark.parametrize(
    ("job", "late"),
    [
        (parsing.parse_price_files, "2025-08-01.jsonl"),
        (parsing.parse_weather_files, ".jsonl"),
    ],
)
def test_late_arriving_files_are_merged_into_history(
    spark, awkward_dir, tmp_path, output_dir, job, late
):
    on_time_files = [
        file
        for file in table_rows(awkward_dir, "landed_files")
        if not file["file_path"].endswith(late)
    ]
    job(spark, write_tables(tmp_path / "early", landed_files=on_time_files), output_dir)
    parsed_df = job(spark, awkward_dir, output_dir, "rest")
    assert_same_rows(
        parsed_df.drop("record_hash"), getattr(slow_files, job.__name__)(awkward_dir)
    )

    (totals,) = read_latest_json_rows(
        output_dir, "manifests", "rest", "parse", "totals"
    )
    manifest_files = read_latest_json_rows(
        output_dir, "manifests", "rest", "parse", "files"
    )
    assert all(
        totals[column] == sum(file[column] for file in manifest_files) > 0
        for column in ROW_COUNT_COLUMNS
    )


def test_second_ingest_run_skips_all_files(spark, small_dir, output_dir):
    first, second = (
        collect_rows(registry.register_landed_files(spark, small_dir, output_dir))
        for _ in range(2)
    )
    input_files = [
        file for file in slow_files.list_files(small_dir) if file["feed"] != "exports"
    ]
    assert (
        sum(row["files_ingested"] for row in first)
        == sum(row["files_skipped"] for row in second)
        == len(input_files)
    )
    assert {row["rows_ingested"] for row in second} == {0}


def test_ingest_skips_files_older_than_modified_since(spark, small_dir):
    since = parse_utc("2025-08-01")
    totals_df = registry.register_landed_files(
        spark, small_dir, feeds=["prices", "weather"], modified_since=since
    )
    recent_counts = Counter(
        file["feed"]
        for file in slow_files.read_file_payloads(small_dir)
        if file["modified_at"] >= since
    )
    assert recent_counts.pop("trades") and recent_counts["prices"]
    assert dict(totals_df.select("feed", "files_scanned").collect()) == recent_counts


def test_futures_load_uses_custom_header_mapping(spark, awkward_dir, output_dir):
    quotes_df = parsing.load_futures_files(
        spark, awkward_dir, output_dir, headers={"price_value": "Lots"}
    )
    assert {row.price_value for row in quotes_df.collect()} == {1.0, 2.0, None}
    statuses_df = parsing.read_registered_files(Warehouse(spark, output_dir)).select(
        "parse_status", "skip_reason"
    )
    assert set(statuses_df.collect()) == {
        ("PARSED", None),
        ("PARSED_WITH_WARNINGS", None),
        ("ERROR", "no_records"),
        ("ERROR", "payload_error"),
    }


def test_history_merge_recovers_from_interruption_and_is_idempotent(
    spark, awkward_dir, output_dir
):
    with stopping_before("bronze_price_history"):
        history.apply_price_revisions(spark, awkward_dir, output_dir)
    history.apply_price_revisions(spark, awkward_dir, output_dir)
    outcomes_df = history.apply_price_revisions(spark, awkward_dir, output_dir)
    assert_same_rows(outcomes_df, run_duckdb_query(awkward_dir, MERGE_OUTCOMES))

    warehouse = Warehouse(spark, output_dir)
    history_df = warehouse.table(layers.PRICE_HISTORY).read()
    assert_same_rows(history_df, run_duckdb_query(awkward_dir, PRICE_HISTORY))
    row_counts = (
        warehouse.table(spec).read().count()
        for spec in (layers.PRICE_REPORT_LOG, layers.REJECTED_PRICE_REPORTS)
    )
    assert sum(row_counts) == len(table_rows(awkward_dir, "price_reports"))


def test_late_correction_rewrites_only_its_date_partition(
    spark, small_dir, tmp_path, output_dir
):
    warehouse = Warehouse(spark, output_dir)
    reports = table_rows(small_dir, "price_reports")
    history.merge_price_reports(
        warehouse, spark.read.parquet(f"{small_dir}/price_reports.parquet")
    )
    files_before = list_data_files(output_dir, "bronze_price_history")
    target_row = warehouse.table(layers.PRICE_HISTORY).read().first()
    (report,) = (row for row in reports if row["report_id"] == target_row.report_id)
    correction = report | {
        "report_id": 10**9,
        "landed_at": parse_utc("2026-01-01"),
        "modal_price": "1",
    }
    input_dir = write_tables(tmp_path / "tables", price_reports=[*reports, correction])
    history.merge_price_reports(
        warehouse,
        spark.read.parquet(f"{input_dir}/price_reports.parquet").filter(
            "report_id = 1e9"
        ),
    )

    rewritten_files = list_data_files(output_dir, "bronze_price_history") ^ files_before
    assert {file.parent.name for file in rewritten_files} == {
        f"reported_date={target_row.reported_date}"
    }
    assert_same_rows(
        warehouse.table(layers.PRICE_HISTORY).read(),
        run_duckdb_query(input_dir, PRICE_HISTORY),
    )


def test_single_correction_reads_and_rewrites_one_bucket(
    spark, small_dir, tmp_path, output_dir
):
    warehouse = Warehouse(spark, output_dir)
    reports = [
        row
        for row in table_rows(small_dir, "price_reports")
        if " Aug 2025" in (row["reported_date"] or "")
    ]
    correction = reports[5] | {
        "report_id": 10**9,
        "landed_at": parse_utc("2026-01-01"),
        "modal_price": "1",
    }
    input_dir = write_tables(tmp_path / "tables", price_reports=[*reports, correction])
    raw_df = spark.read.parquet(f"{input_dir}/price_reports.parquet")
    with configured(spark, {BUCKETS_SETTING: "4"}):
        initial_partitions = history.merge_price_reports(
            warehouse, raw_df.filter("report_id < 1e9")
        )

    with partitions_read() as reads, partitions_written(output_dir) as writes:
        (updated_partition,) = history.merge_price_reports(
            warehouse, raw_df.filter("report_id = 1e9")
        )
    day, bucket = updated_partition.split("/")
    assert sum(partition.startswith(day) for partition in initial_partitions) > 1
    assert (
        reads["bronze_price_history"]
        == writes["bronze_price_history"]
        == {updated_partition}
    )
    assert (
        reads["bronze_price_report_log"]
        == writes["bronze_price_report_log"]
        == {f"year_month=2025-08/{bucket}"}
    )
    assert_same_rows(
        warehouse.table(layers.PRICE_HISTORY).read(),
        run_duckdb_query(input_dir, PRICE_HISTORY),
    )


def test_silver_rebuild_overwrites_previous_build(
    spark, small_dir, awkward_dir, output_dir
):
    silver.build_silver_prices(spark, small_dir, output_dir)
    assert_same_rows(
        silver.build_silver_prices(spark, awkward_dir, output_dir),
        run_duckdb_query(awkward_dir, SILVER_PRICES),
    )
    unmatched = {
        row["market_key"]
        for row in read_latest_json_rows(output_dir, "reports", "unmatched_prices")
    }
    assert unmatched == {"newtown", "sindiana"}


def test_write_weather_shards_is_idempotent(spark, awkward_dir, output_dir):
    for _ in range(2):
        history.write_weather_shards(
            spark, awkward_dir, output_dir, layout="tile", view="tiled"
        )
    assert not spark.catalog.getTable("tiled").isTemporary
    assert_same_rows(spark.table("tiled"), slow_files.write_weather_shards(awkward_dir))
