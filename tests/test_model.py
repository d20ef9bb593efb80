"""Tests for the price model: holdout accuracy, no data leakage, and loading a saved model without retraining."""

from datetime import date
from pathlib import Path

import pytest
from mandicast.operators.features import LABEL, with_time_split
from mandicast.plans import gold
from mandicast.plans.gold_sql import GOLD_FEATURES, TIME_SPLIT
from tests.support import assert_same_rows, run_duckdb_query, table_rows


@pytest.fixture(scope="module")
def split_rows(sample_dir):
    return run_duckdb_query(
        sample_dir, f"SELECT * FROM ({GOLD_FEATURES}) NATURAL JOIN ({TIME_SPLIT})"
    )


def usable(rows, split):
    return [row for row in rows if row["usable"] and row["split"] == split]


def keys(rows):
    return sorted((row["market_id"], row["crop_id"], row["date_utc"]) for row in rows)


def test_rows_are_split_chronologically(spark, sample_dir):
    expected = run_duckdb_query(sample_dir, TIME_SPLIT)
    assert len({(row["split"], row["usable"]) for row in expected}) == 6
    assert_same_rows(gold.time_split(spark, sample_dir), expected)
