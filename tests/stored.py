"""Helpers for inspecting job output files and deriving expected results from landed files."""

from collections import defaultdict
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from mandicast.feeds import PRICE_MEASURES, TRADE_MEASURES
from mandicast.sources import layers
from mandicast.sources.storage import WHOLE_TABLE, Table
from tests.brute_force import files as slow_files
from tests.support import table_rows, write_tables


def list_data_files(*folder):
    return set(Path(*folder).rglob("part-*"))


def list_layer_files(folder):
    return {
        file
        for layer in ("bronze", "silver", "gold")
        for spec in layers.LAYERS[layer]
        for file in list_data_files(folder, spec.name)
    }


@contextmanager
def partitions_read():
    """Yield the partitions read inside the block, by table. An empty partition name means a full table read."""
    original_read = Table.read
    partitions_by_table = defaultdict(set)

    def spy_read(table, partitions=None):
        partitions_by_table[table.spec.name].update(
            WHOLE_TABLE if partitions is None else partitions
        )
        return original_read(table, partitions)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "read", spy_read)
        yield partitions_by_table


@contextmanager
def partitions_written(folder):
    """Yield the partitions where the block adds or removes files, by table. Populated only after the block exits."""
    files_before = list_data_files(folder)
    partitions_by_table = defaultdict(set)
    yield partitions_by_table
    for file in list_data_files(folder) ^ files_before:
        table, *partition = file.parent.relative_to(folder).parts
        partitions_by_table[table].add("/".join(partition))


@contextmanager
def plans_written():
    """Yield the physical plans of the DataFrames written inside the block, by table."""
    original_save = DataFrameWriter.save
    plans_by_table = defaultdict(list)

    def spy_save(writer, path=None, **options):
        plans_by_table[Path(path or "").name].append(
            writer._df._jdf.queryExecution().executedPlan().toString()
        )
        original_save(writer, path, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "save", spy_save)
        yield plans_by_table


def write_tables_from_files(data_dir, folder, include_archives=False):
    """Write input tables containing exactly the latest rows parsed from the landed files."""

    def get_latest_rows(rows, id_column, string_columns=()):
        string_values = (
            {
                name: None if row[name] is None else str(row[name])
                for name in string_columns
            }
            for row in rows
        )
        input_rows = (
            row | strings | {id_column: n, "landed_at": 0}
            for n, (row, strings) in enumerate(zip(rows, string_values))
        )
        return [row for row in input_rows if row["is_latest"]]

    prices = get_latest_rows(
        slow_files.parse_price_files(data_dir),
        "report_id",
        ("reported_date", *PRICE_MEASURES),
    )
    trades = get_latest_rows(
        slow_files.parse_trade_files(data_dir), "trade_id", TRADE_MEASURES
    )
    weather = get_latest_rows(slow_files.parse_weather_files(data_dir), "reading_id")
    quotes = slow_files.load_futures_files(data_dir)
    quotes += slow_files.unpack_futures_archives(data_dir) if include_archives else []
    return write_tables(
        folder,
        markets=table_rows(data_dir, "markets"),
        price_reports=prices,
        trade_reports=[
            row | {"created_at": str(row["reported_date"])} for row in trades
        ],
        weather_readings=[
            row | {"reading_date": str(row["date_utc"])} for row in weather
        ],
        futures_quotes=[row | {"trade_date": row["date_utc"]} for row in quotes],
    )
