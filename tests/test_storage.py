"""Tests for warehouse tables, the JSON Lines reader and the shared checkpoint directory."""

import gzip
import hashlib
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from mandicast import session
from mandicast.plans.incremental import merge_batch
from mandicast.session import checkpointed, get_shared_folder
from mandicast.sources.layers import with_shifted_days
from mandicast.sources.storage import TableSpec, Warehouse, read_json_lines
from tests.stored import list_data_files, plans_written
from tests.support import assert_same_rows

SPEC = TableSpec(
    "stock",
    "A table for the tests",
    "id int NOT NULL, amount int, unit string, shelf string",
    key=("id",),
    partition_by=("shelf",),
    defaults={"unit": "'kg'"},
)


@pytest.fixture
def stock(spark, output_dir):
    table = Warehouse(spark, output_dir).table(SPEC)
    table.append(rows(spark, (1, 10, "a"), (2, 20, "a"), (3, 30, "b"), (4, 40, None)))
    return table


def rows(spark, *values):
    return spark.createDataFrame(list(values), "id int, amount int, shelf string")


def read_amounts(table):
    return sorted(row.amount for row in table.read().collect())


def test_missing_table_reads_as_empty(spark, output_dir):
    empty_df = Warehouse(spark, output_dir).table(SPEC).read()
    assert (empty_df.count(), empty_df.columns) == (
        0,
        ["id", "amount", "unit", "shelf"],
    )


def test_missing_columns_use_defaults_or_raise_if_required(spark, stock):
    assert {row.unit for row in stock.read().collect()} == {"kg"}
    with pytest.raises(ValueError, match="needs the column id"):
        stock.append(rows(spark).drop("id"))


def test_append_new_skips_existing_keys(spark, stock):
    stock.append_new(rows(spark, (1, 11, "a"), (4, 44, None), (5, 50, "a")))
    assert read_amounts(stock) == [10, 20, 30, 40, 50]


def test_upsert_does_not_rewrite_unaffected_partitions(spark, stock):
    files_before = list(Path(stock.path, "shelf=b").iterdir())
    stock.upsert(rows(spark, (1, 11, "a"), (5, 50, "c")))
    assert read_amounts(stock) == [11, 20, 30, 40, 50]
    assert list(Path(stock.path, "shelf=b").iterdir()) == files_before


def test_replace_clears_partitions_without_new_rows(spark, stock):
    stock.replace(rows(spark, (1, 11, "a")), ["shelf=a", "shelf=b"])
    assert read_amounts(stock) == [11, 40]
    stock.replace(rows(spark))
    assert read_amounts(stock) == []


def test_warehouse_rejects_path_traversal(spark, output_dir):
    with pytest.raises(ValueError, match="not a plain folder name"):
        Warehouse(spark, output_dir).path("models", "..")


def test_shifted_days_cross_year_boundary():
    assert with_shifted_days(["date_utc=2025-01-03"], -7) == [
        "date_utc=2024-12-27",
        "date_utc=2025-01-03",
    ]
    assert with_shifted_days(["date_utc=2024-12-27"], 7) == [
        "date_utc=2024-12-27",
        "date_utc=2025-01-03",
    ]


def test_reads_plain_and_compressed_json_lines(spark, tmp_path):
    (tmp_path / "plain.jsonl").write_text('{"a": 1}\n\n{"a": 2}\n')
    (tmp_path / "packed.jsonl.gz").write_bytes(gzip.compress(b'{"a": 3}\n'))
    assert sorted(
        row.a for row in read_json_lines(spark, str(tmp_path), "a int").collect()
    ) == [1, 2, 3]

    # Synthetic input: a corrupt download that is not valid gzip.
    (tmp_path / "damaged.jsonl.gz").write_bytes(b"not an archive")
    assert (
        len(
            read_json_lines(
                spark, str(tmp_path), "a int", skip_unreadable=True
            ).collect()
        )
        == 3
    )
    with pytest.raises(Exception, match="damaged.jsonl.gz"):
        read_json_lines(spark, str(tmp_path), "a int").collect()


def test_checkpoints_and_default_output_use_shared_folder(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpointed(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert Warehouse(spark).root.startswith(checkpoint_dir)


def test_shared_folder_defaults_to_temp_dir_in_local_mode():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    assert [
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    ] == checkpoint_dirs
    assert Path(checkpoint_dirs[0]).is_dir()


def test_shared_folder_must_be_configured_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_reports_are_never_overwritten(spark, output_dir):
    warehouse = Warehouse(spark, output_dir)
    for size in (2, 1):
        warehouse.report("sizes", spark.range(size))
    incomplete_dir = Path(warehouse.new_edition("reports", "sizes"))
    incomplete_dir.mkdir()
    assert len(list(incomplete_dir.parent.iterdir())) == 3
    assert spark.read.json(warehouse.latest_edition("reports", "sizes")).count() == 1


@pytest.mark.parametrize(
    ("limit", "join"), [(10_000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_broadcasts_only_below_size_threshold(spark, monkeypatch, capsys, limit, join):
    monkeypatch.setattr(session, "LARGEST_BROADCAST_BYTES", limit)
    spark.range(1000).join(session.broadcast_if_small(spark.range(100)), "id").explain()
    assert join in capsys.readouterr().out


def test_small_batch_recomputes_only_affected_keys_unless_replayed(spark, output_dir):
    warehouse = Warehouse(spark, output_dir)
    input_counts = []
    log_table = warehouse.table(SPEC)
    counts_table = warehouse.table(
        TableSpec(
            "tally",
            "",
            "amount int, count bigint, shelf string",
            partition_by=("shelf",),
        )
    )

    def compute_counts(log_df):
        input_counts.append(log_df.count())
        return log_df.groupBy("shelf", "amount").count()

    large_batch_df = rows(
        spark,
        *((row_id, row_id % 20, shelf) for row_id, shelf in enumerate("a" * 40 + "b")),
    )
    for batch_df in (
        large_batch_df,
        rows(spark, (99, 7, "a")),
        rows(spark, (99, 7, "a")),
    ):
        merge_batch(batch_df, log_table, counts_table, compute_counts, ["amount"])
        assert_same_rows(
            counts_table.read(), log_table.read().groupBy("shelf", "amount").count()
        )
    assert input_counts == [41, 3, 41]


def test_ids_are_generated_after_shuffle_and_stored_with_zstd(spark, output_dir):
    spec = replace(
        SPEC, columns=f"code string NOT NULL, {SPEC.columns}", id_column="code"
    )
    table = Warehouse(spark, output_dir).table(spec)
    with plans_written() as plans:
        table.append(rows(spark, (7, 10, "a")))
        table.replace(table.read())
    for plan in plans["stock"]:
        post_shuffle, pre_shuffle = plan.split("Exchange")
        assert "sha2" in post_shuffle and "code" not in pre_shuffle
    assert table.read().first().code == hashlib.sha256(b"7").hexdigest()[:32]
    assert {file.suffixes[-2] for file in list_data_files(table.path)} == {".zstd"}
