"""Helpers for building input tables and comparing results."""

import json
import math
import os
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mandicast.feeds import WEATHER_MEASURES
from mandicast.sources.storage import Table

TIMESTAMP = pa.timestamp("us", "UTC")


def _string_columns(names):
    return dict.fromkeys(names.split(), pa.string())


INPUT_COLUMNS = {
    "price_reports": {
        "report_id": pa.int64(),
        "landed_at": TIMESTAMP,
        **_string_columns(
            "state_name district_name market_name commodity_name commodity_group variety grade"
        ),
        **_string_columns("reported_date arrivals min_price max_price modal_price"),
    },
    "trade_reports": {
        "trade_id": pa.int64(),
        "landed_at": TIMESTAMP,
        **_string_columns(
            "state_name apmc commodity created_at min_price modal_price max_price"
        ),
        **_string_columns(
            "commodity_arrivals commodity_traded trade_status commodity_uom"
        ),
    },
    "futures_quotes": {
        "ticker_symbol": pa.string(),
        "trade_date": pa.date32(),
        **_string_columns("crop_name contract_type"),
        "expiry_date": pa.date32(),
        "price_value": pa.float64(),
        "price_unit": pa.string(),
    },
    "weather_readings": {
        "reading_id": pa.int64(),
        "landed_at": TIMESTAMP,
        "file_path": pa.string(),
        "lat": pa.float64(),
        "lon": pa.float64(),
        "reading_date": pa.string(),
        **dict.fromkeys(WEATHER_MEASURES, pa.float64()),
    },
    "markets": {
        **_string_columns("market_id market_name state_name district_name"),
        "lat": pa.float64(),
        "lon": pa.float64(),
        **_string_columns("resolved_name country_code"),
        "created_at": TIMESTAMP,
    },
    "geocode_candidates": {
        "candidate_id": pa.int64(),
        "query_text": pa.string(),
        "candidate_no": pa.int32(),
        **_string_columns("display_name lat lon place_class place_type"),
        "importance": pa.float64(),
        "address": pa.struct({"country_code": pa.string()}),
    },
    "landed_files": {
        "file_path": pa.string(),
        "modified_at": TIMESTAMP,
        "file_bytes": pa.binary(),
    },
    "web_responses": {
        "response_id": pa.int64(),
        "collector_id": pa.int64(),
        **_string_columns("page_kind url"),
        "fetched_at": TIMESTAMP,
        "http_status": pa.int32(),
        "body": pa.string(),
    },
    "bulletin_grids": {
        "doc_id": pa.int64(),
        "page_no": pa.int32(),
        "table_no": pa.int32(),
        "cells": pa.list_(pa.list_(pa.string())),
    },
    "weather_responses": {
        "request_id": pa.int64(),
        "fetched_at": TIMESTAMP,
        **_string_columns("location_key fetch_mode time_zone"),
        "start_date": pa.date32(),
        "end_date": pa.date32(),
        "time_start": pa.int64(),
        "time_end": pa.int64(),
        "interval_s": pa.int32(),
        "daily_values": pa.list_(pa.list_(pa.float64())),
    },
    "fetch_ledger": {"collector_id": pa.int64(), "entry_text": pa.string()},
}


def parse_utc(text):
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_table(path, name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), pa.schema(INPUT_COLUMNS[name])), path
    )


def write_tables(folder, **tables):
    """Write all input tables from lists of dicts. Omitted tables are empty and omitted columns are null."""
    assert set(tables) <= set(INPUT_COLUMNS)
    for name in INPUT_COLUMNS:
        write_table(Path(folder) / f"{name}.parquet", name, tables.get(name, ()))
    return str(folder)


def write_volume(folder, landed_files):
    """Write each row of ``landed_files`` as a file on disk."""
    for file in landed_files:
        path = Path(f"{folder}{file['file_path']}")
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["file_bytes"])
        os.utime(path, (file["modified_at"].timestamp(),) * 2)
    return str(folder)


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def stopping_before(table_name):
    """Inject a failure just before the job in this block writes ``table_name``."""
    original_write = Table._write

    def failing_write(table, df, mode):
        if table.spec.name == table_name:
            raise InterruptedError("stopped by the test")
        original_write(table, df, mode)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Table, "_write", failing_write)
        yield


def table_rows(folder, name):
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def run_duckdb_query(folder, query):
    with duckdb.connect() as connection:
        for name in INPUT_COLUMNS:
            connection.read_parquet(str(Path(folder) / f"{name}.parquet")).create_view(
                name
            )
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def create_df(spark, rows, schema_ddl):
    """Create a DataFrame from tuples via Arrow, so reading it does not need a Python worker."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def collect_rows(df):
    return df.toArrow().to_pylist()


def read_latest_json_rows(*path, subdir=""):
    """Read the JSON Lines rows from the latest version of an export, report, manifest or model."""
    parts = sorted((max(Path(*path).iterdir()) / subdir).glob("part-*"))
    assert parts, f"nothing was written to {Path(*path)}"
    return [
        json.loads(line) for part in parts for line in part.read_bytes().splitlines()
    ]


def assert_same_rows(actual, expected):
    """Assert that columns and rows match, ignoring order and allowing for floating-point error."""
    actual, expected = (
        rows if isinstance(rows, list) else collect_rows(rows)
        for rows in (actual, expected)
    )
    if actual and expected:
        assert sorted(actual[0]) == sorted(expected[0])
    actual, expected = (
        sorted(map(_normalize_row, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name])
        }
        assert (
            not mismatches
        ), f"{mismatches} in {actual_row}; {len(actual)} rows for {len(expected)}"
    assert len(actual) == len(expected), (
        actual[len(expected) :] or expected[len(actual) :]
    )[:3]


def _normalize_row(row):
    def normalize_value(value):
        is_tz_aware = isinstance(value, datetime) and value.tzinfo
        return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value

    return {name: normalize_value(row[name]) for name in sorted(row)}


def _sort_key(row):
    exact_values = [
        repr(value) for value in row.values() if not isinstance(value, float | None)
    ]
    return exact_values, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
        for value in row.values()
    ]


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right and type(left) is type(right)
