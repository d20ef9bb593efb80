"""Tests that compaction changes the file layout without affecting table contents or later incremental loads."""

from datetime import date

import pytest

from mandicast.plans import parsing
from mandicast.plans.compaction import compact_layer_tables, measure_layout
from mandicast.sources import layers
from mandicast.sources.publishing import publish_view
from mandicast.sources.storage import Table, Warehouse
from tests.brute_force import files as slow_files
from tests.stored import list_data_files
from tests.support import (
    assert_same_rows,
    create_df,
    collect_rows,
    stopping_before,
    write_tables,
)
from tests.test_retraction import trade, make_trade_file


def prices(spark, *markets):
    rows = [
        (market, "gram", date(2025, 8, 7), None, market, "v1") for market in markets
    ]
    schema_ddl = "market_id string, crop_id string, date_utc date, price_value double, feature_id string"
    return create_df(spark, rows, f"{schema_ddl}, feature_version string")


@pytest.fixture
def warehouse(spark, output_dir):
    """Create a warehouse with one month of silver trades in two files, with null prices and a duplicate row."""
    warehouse = Warehouse(spark, output_dir)
    for markets in ("abcd", "defg"):
        warehouse.table(layers.SILVER_TRADES).append(prices(spark, *markets))
    return warehouse


def compact(warehouse, **options):
    return {
        row[0]: row[1:]
        for row in compact_layer_tables(
            warehouse.spark, warehouse.root, **options
        ).collect()
    }


def test_compacts_small_files_once_and_retains_old_files(warehouse):
    original_table = warehouse.table(layers.SILVER_TRADES)
    files = list_data_files(original_table.path)
    rows = collect_rows(original_table.read())
    assert compact(warehouse) == {"silver_trades_daily": ("merged", 8, 1, 1, 2, 1)}
    assert compact(warehouse) == {"silver_trades_daily": ("kept", 0, 1, 1, 1, 1)}
    assert_same_rows(warehouse.table(layers.SILVER_TRADES).read(), rows)
    assert list_data_files(original_table.path) == files


def test_rebuckets_by_measured_size_and_updates_views(spark, warehouse):
    original_table = warehouse.table(layers.SILVER_TRADES)
    view = publish_view(warehouse, original_table, ["market_id"])
    files = list_data_files(original_table.path)
    report = compact(
        warehouse, bucket_bytes=measure_layout(original_table).largest_period_bytes // 3
    )
    assert report["silver_trades_daily"][:4] == ("rebucketed", 8, 1, 4)
    assert all("/bucket=" in path for path in spark.table(view).inputFiles())
    assert (
        "".join(sorted(row.market_id for row in spark.table(view).collect()))
        == "abcddefg"
    )
    assert list_data_files(original_table.path) == files


def test_no_table_is_swapped_unless_all_copies_succeed(spark, warehouse):
    warehouse.table(layers.GOLD_FEATURES).append(prices(spark, "a"))
    with stopping_before("gold_features"):
        compact(warehouse, buckets=2)
    assert warehouse.table(layers.SILVER_TRADES).buckets == 1
    assert {outcome[3] for outcome in compact(warehouse, buckets=2).values()} == {2}


def test_concurrent_append_aborts_compaction_without_data_loss(
    spark, warehouse, monkeypatch
):
    original_copy_to = Table.copy_to

    def copy_with_concurrent_append(table, *args):
        copied_table = original_copy_to(table, *args)
        table.append(prices(spark, "late"))
        return copied_table

    monkeypatch.setattr(Table, "copy_to", copy_with_concurrent_append)
    with pytest.raises(RuntimeError, match="old files stay in force"):
        compact(warehouse)
    assert warehouse.table(layers.SILVER_TRADES).read().count() == 9


def test_incremental_load_after_rebucketing_rewrites_one_bucket_and_matches_full_load(
    spark, tmp_path, output_dir
):
    initial_file = make_trade_file(
        "first",
        1,
        *(trade("GRAM", 30) | {"apmc": f"YARD {index}"} for index in range(12)),
    )
    parsing.parse_trade_files(
        spark,
        write_tables(tmp_path / "before", landed_files=[initial_file]),
        output_dir,
    )
    warehouse = Warehouse(spark, output_dir)
    report = compact(warehouse, buckets=4)
    assert (
        report["bronze_trade_records"][:4]
        == report["bronze_trade_rows"][:4]
        == ("rebucketed", 12, 1, 4)
    )

    path = warehouse.table(layers.BRONZE_TRADE_ROWS).path
    files = list_data_files(path)
    correction = make_trade_file("late", 2, trade("GRAM", 31) | {"apmc": "YARD 3"})
    input_dir = write_tables(
        tmp_path / "after", landed_files=[initial_file, correction]
    )
    parsed_df = parsing.parse_trade_files(spark, input_dir, output_dir)
    assert_same_rows(
        parsed_df.drop("record_hash"), slow_files.parse_trade_files(input_dir)
    )
    assert (
        len({file.parent for file in list_data_files(path) ^ files}) == 1 < len(files)
    )


def test_empty_warehouse_is_noop_and_bucket_count_must_be_positive(spark, output_dir):
    assert compact(Warehouse(spark, output_dir)) == {}
    with pytest.raises(ValueError, match="positive"):
        compact(Warehouse(spark, output_dir), buckets=0)
