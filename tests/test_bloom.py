"""Tests that registry lookups shuffle only the rows relevant to the current batch."""

import pytest

from mandicast.operators.bloom import bloom_semi_join, apply_bloom_filter
from mandicast.plans import parsing, registry
from mandicast.sources.storage import Warehouse
from tests.brute_force import files as slow_files
from tests.stored import partitions_read
from tests.support import assert_same_rows, parse_utc, configured, write_tables
from tests.test_retraction import trade, make_trade_file


@pytest.fixture
def tables(spark):
    return [
        spark.range(*bounds).selectExpr("sha1(string(id)) AS key")
        for bounds in ((0, 200_000), (-50, 200))
    ]


def test_bloom_filter_output_scales_with_batch_size_not_table_size(
    spark, tables, capsys
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = apply_bloom_filter(*tables, "key")
        filtered_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert 200 <= filtered_df.count() < 210


def test_undersized_filter_has_false_positives_but_semi_join_is_exact(tables):
    assert 1000 < apply_bloom_filter(*tables, "key", words=16).count() < 50_000
    assert bloom_semi_join(*tables, "key").count() == 200


def write_monthly_files(folder, num_months):
    landed_files = [
        make_trade_file(f"month{month}", month, trade("GRAM", month))
        for month in range(1, num_months + 1)
    ]
    return write_tables(folder / str(num_months), landed_files=landed_files)


def test_parsing_skips_completed_ingest_runs(spark, tmp_path, output_dir):
    parsing.parse_trade_files(
        spark, write_monthly_files(tmp_path, 1), output_dir, "first"
    )
    registry.register_landed_files(
        spark, write_monthly_files(tmp_path, 2), output_dir, "second", ["trades"]
    )
    for run_id, expected in (
        ("second", {"feed=trades/run_id=second"}),
        ("third", set()),
    ):
        with partitions_read() as reads:
            parsing.parse_files(Warehouse(spark, output_dir), run_id, ["trades"])
        assert reads["bronze_files"] == expected


def test_ingest_run_stays_pending_with_new_or_deferred_files(
    spark, tmp_path, output_dir
):
    warehouse = Warehouse(spark, output_dir)
    input_dir = write_monthly_files(tmp_path, 3)
    parsing.parse_trade_files(
        spark, write_monthly_files(tmp_path, 1), output_dir, "reused"
    )
    registry.register_landed_files(spark, input_dir, output_dir, "reused", ["trades"])
    parsing.parse_files(
        warehouse, "some", ["trades"], modified_before=parse_utc("2025-02-15")
    )
    assert parsing.read_latest_rows(warehouse, "trades").first().modal_price == 2
    parsed_df = parsing.parse_trade_files(spark, input_dir, output_dir)
    assert_same_rows(
        parsed_df.drop("record_hash"), slow_files.parse_trade_files(input_dir)
    )
