"""Tests that large batches merge with few shuffles. They lower the small-batch threshold to avoid large inputs."""

import re
from datetime import date, timedelta

import pytest

from mandicast.plans import gold_sql, history, history_sql, incremental
from mandicast.sources import layers, tables
from mandicast.sources.storage import Warehouse
from mandicast.streaming.prices import update_labels
from tests.stored import plans_written
from tests.support import (
    assert_same_rows,
    parse_utc,
    configured,
    run_duckdb_query,
    write_tables,
)

PLACE = {"state_name": "Goa", "market_name": "Mapusa"}


@pytest.fixture
def data_dir(spark, tmp_path, monkeypatch):
    """Write onion and rice prices for twice as many days as cores, plus a later report of each onion price."""
    monkeypatch.setattr(incremental, "SMALL_BATCH_ROWS", 0)
    days = [
        date(2025, 5, 25) + timedelta(offset)
        for offset in range(2 * spark.sparkContext.defaultParallelism)
    ]
    batches = (
        ("Onion", "2025-06-30", 2),
        ("Rice", "2025-06-30", 2),
        ("Onion", "2025-07-02", 3),
    )
    reports = [
        dict(
            PLACE,
            commodity_name=crop,
            landed_at=parse_utc(landed_at),
            reported_date=str(day),
            modal_price=f"1{day.day % modulus}",
        )
        for crop, landed_at, modulus in batches
        for day in days
    ]
    reports_with_ids = [
        report | {"report_id": report_id} for report_id, report in enumerate(reports)
    ]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield write_tables(
            tmp_path / "tables",
            price_reports=reports_with_ids,
            markets=[PLACE | {"market_id": "M1"}],
        )


def shuffles(plan):
    return re.findall(r"Exchange hashpartitioning\((\w+)", plan)


def test_versioning_medians_and_write_share_one_shuffle_by_date(
    spark, data_dir, output_dir
):
    raw_df, markets_df = (
        tables.read_table(spark, data_dir, spec)
        for spec in (tables.PRICE_REPORTS, tables.MARKETS)
    )
    warehouse = Warehouse(spark, output_dir)
    with plans_written() as plans:
        for batch_df in (raw_df.filter("commodity_name = 'Rice'"), raw_df):
            update_labels(warehouse, batch_df, markets_df)
    assert list(map(shuffles, plans[layers.LABEL_REPORT_LOG.name])) == [[], []]
    assert (
        list(map(shuffles, plans[layers.MODAL_PRICES.name])) == [["reported_date"]] * 2
    )
    assert warehouse.table(layers.LABEL_REPORT_LOG).read().count() == raw_df.count()
    assert_same_rows(
        warehouse.table(layers.PRICE_LABELS).read(),
        run_duckdb_query(data_dir, gold_sql.PRICE_LABELS),
    )


def test_days_exceeding_task_row_limit_are_partitioned_by_key(
    spark, data_dir, output_dir, monkeypatch
):
    monkeypatch.setattr(incremental, "DAY_TASK_ROWS", 2)
    warehouse = Warehouse(spark, output_dir)
    with plans_written() as plans:
        history.merge_price_reports(
            warehouse, tables.read_table(spark, data_dir, tables.PRICE_REPORTS)
        )
    assert "state_name" in shuffles(*plans[layers.PRICE_HISTORY.name])
    assert_same_rows(
        warehouse.table(layers.PRICE_HISTORY).read(),
        run_duckdb_query(data_dir, history_sql.PRICE_HISTORY),
    )


def test_merge_outcomes_version_only_keys_in_batch(spark, data_dir, monkeypatch):
    original_fn = history.number_versions
    captured_dfs = []
    monkeypatch.setattr(
        history,
        "number_versions",
        lambda df, rule: captured_dfs.append(df) or original_fn(df, rule),
    )
    assert_same_rows(
        history.apply_price_revisions(spark, data_dir),
        run_duckdb_query(data_dir, history_sql.MERGE_OUTCOMES),
    )
    assert {row.commodity_name for row in captured_dfs[0].collect()} == {"Onion"}
