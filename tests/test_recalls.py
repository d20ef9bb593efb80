"""Tests that recalling a file removes its data from every layer and that restoring it undoes the recall."""

import json

import duckdb
import pyarrow as pa
import pytest

from mandicast.operators.features import LABEL
from mandicast.plans import gold, parsing, recalls, registry
from mandicast.plans.gold_sql import GOLD_FEATURES
from mandicast.plans.recalls_sql import SUSPECT_FILES
from mandicast.sources.storage import Warehouse
from tests.brute_force import files as slow_files
from tests.stored import list_layer_files, write_tables_from_files
from tests.support import (
    assert_same_rows,
    read_latest_json_rows,
    run_duckdb_query,
    table_rows,
    write_tables,
)
from tests.test_retraction import trade, make_trade_file


def compute_expected_gold(work_dir, markets, landed_files):
    input_dir = write_tables(
        work_dir / "files", markets=markets, landed_files=landed_files
    )
    return run_duckdb_query(
        write_tables_from_files(input_dir, work_dir / "reports"), GOLD_FEATURES
    )


def make_landed_file(path, content):
    return make_trade_file("", 9) | {
        "file_path": f"/landing/{path}",
        "file_bytes": content.encode(),
    }


def current_trades(spark, output_dir):
    trades_df = parsing.read_latest_rows(Warehouse(spark, output_dir), "trades")
    return sorted(row.modal_price for row in trades_df.collect())


def test_recall_applies_to_file_content_not_path(spark, tmp_path, output_dir):
    def ingest(month, price):
        landed_files = [make_trade_file("day", month, trade("GRAM", price))]
        parsing.parse_trade_files(
            spark,
            write_tables(tmp_path / str(month), landed_files=landed_files),
            output_dir,
        )
        return current_trades(spark, output_dir)

    assert ingest(1, 300) == [300]
    recalls.recall_files(
        spark, output_dir, "/landing/trades/c/day.jsonl", "slipped digit"
    )
    assert (
        current_trades(spark, output_dir),
        ingest(2, 30),
        ingest(3, 300),
        ingest(4, 31),
    ) == ([], [30], [], [31])
    recalls.restore_files(spark, output_dir, "/landing/trades/c/day.jsonl")
    assert (current_trades(spark, output_dir), ingest(5, 300)) == ([31], [300])


def test_recall_leaves_pending_files_unparsed_and_rejects_partial_directory_names(
    spark, tmp_path, output_dir
):
    landed_files = [
        make_trade_file("a", 1, trade("GRAM", 30)),
        make_trade_file("b", 2, trade("GRAM", 300)),
    ]
    input_dir = write_tables(tmp_path / "in", landed_files=landed_files)
    registry.register_landed_files(spark, input_dir, output_dir)
    with pytest.raises(FileNotFoundError):
        recalls.recall_files(spark, output_dir, "/landing/trade", "typo")
    for path, reason in (("", "unset"), ("/landing", "")):
        with pytest.raises(ValueError):
            recalls.recall_files(spark, output_dir, path, reason)
    assert recalls.recall_files(
        spark, output_dir, landed_files[1]["file_path"], "slipped digit"
    ).isEmpty()
    assert current_trades(spark, output_dir) == []
    parsing.parse_trade_files(spark, input_dir, output_dir)
    assert current_trades(spark, output_dir) == [30]


def test_recall_suspect_files_is_idempotent_and_excludes_them_from_gold(
    spark, sample_dir, tmp_path, output_dir
):
    records = [
        slow_files.typed(file, record)[0]
        | {"file_id": file["file_id"], "file_path": file["file_path"]}
        for file, record, _ in slow_files.enumerate_records(sample_dir)
        if file["feed"] == "prices"
        and not slow_files.get_rejection_reason("prices", record)
    ]
    with duckdb.connect() as connection:
        result = connection.register("records", pa.Table.from_pylist(records)).sql(
            SUSPECT_FILES
        )
        suspect_files = [dict(zip(result.columns, row)) for row in result.fetchall()]
    changes = recalls.recall_suspect_files(spark, sample_dir, output_dir).collect()
    assert_same_rows(
        read_latest_json_rows(output_dir, "reports", "suspect_files"), suspect_files
    )

    markets, landed_files = (
        table_rows(sample_dir, name) for name in ("markets", "landed_files")
    )
    remaining_files = [
        file
        for file in landed_files
        if file["file_path"] not in {row["file_path"] for row in suspect_files}
    ]
    gold_before = compute_expected_gold(tmp_path / "before", markets, landed_files)
    gold_after = compute_expected_gold(tmp_path / "after", markets, remaining_files)
    assert_same_rows(gold.read_snapshot(Warehouse(spark, output_dir)), gold_after)
    old, new = (
        {
            (row["market_id"], row["crop_id"], row["date_utc"]): (
                row["price_t"],
                row[LABEL],
            )
            for row in rows
        }
        for rows in (gold_before, gold_after)
    )
    assert changes and {row[:3] for row in changes} == {
        key for key in old | new if old.get(key) != new.get(key)
    }

    files_before = list_layer_files(output_dir)
    assert (
        recalls.recall_suspect_files(spark, sample_dir, output_dir).isEmpty()
        and list_layer_files(output_dir) == files_before
    )
