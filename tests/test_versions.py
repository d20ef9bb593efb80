"""Tests that version numbering matches a sequential reference implementation, with or without hot-key splitting."""

from itertools import pairwise
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mandicast.operators.versions import (
    VersioningRule,
    get_latest_versions,
    number_versions,
    versions,
)
from tests.brute_force.rules import pick
from tests.support import assert_same_rows, configured

SCHEMA = "key string, position int, price double"


def make_versioning(task_rows):
    return VersioningRule(("key",), ("position",), ("price",), task_rows)


def build_history_sequentially(reports):
    latest_by_key, rows = {}, []
    for key, position, price in reports:
        version, previous_price = latest_by_key.get(key, (0, object()))
        latest_by_key[key] = (version + (price != previous_price), price)
        row = {"key": key, "position": position, "price": price}
        rows.append(
            row
            | {
                "begins_version": price != previous_price,
                "version": latest_by_key[key][0],
            }
        )
    return rows


def build_history(reports):
    rows = [
        row | {"is_latest": True, "next": None}
        for row in build_history_sequentially(reports)
        if row.pop("begins_version")
    ]
    for key in {row["key"] for row in rows}:
        for row, next_row in pairwise(row for row in rows if row["key"] == key):
            row.update(is_latest=False, next=next_row["position"])
    return rows


def test_reverted_value_creates_new_version(spark):
    reports_df = spark.createDataFrame(
        [("k", 1, 5.0), ("k", 2, 5.0), ("k", 3, 6.0), ("k", 4, 5.0)], SCHEMA
    )
    actual = (
        versions(reports_df, make_versioning(100))
        .select("position", "version", "is_latest")
        .collect()
    )
    assert sorted(actual) == [(1, 1, False), (3, 2, False), (4, 3, True)]


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    values=st.lists(
        st.tuples(
            st.sampled_from(["a", "b", None]), st.sampled_from([1.0, 0.0, -0.0, None])
        )
    ),
    task_rows=st.sampled_from([1, 3, 1000]),
)
def test_history_matches_sequential_reference(spark, values, task_rows):
    reports = [(key, position, price) for position, (key, price) in enumerate(values)]
    actual_df = versions(
        spark.createDataFrame(reports[::-1], SCHEMA),
        make_versioning(task_rows),
        {"next": "position"},
    )
    assert_same_rows(actual_df, build_history(reports))


@pytest.mark.parametrize(
    "prices", [[1.0], [1.0] * 6 + [None], [1.0, 2.0, 3.0]], ids=["same", "runs", "busy"]
)
def test_hot_key_versions_are_continuous_across_splits(spark, prices):
    rng = Random(3)
    keys = ["hot"] * 30 + [None] * 20 + [f"key{i}" for i in range(50)]
    reports = [
        (rng.choice(keys), position, rng.choice(prices)) for position in range(2000)
    ]
    reports_df = spark.createDataFrame(rng.sample(reports, len(reports)), SCHEMA)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(
            number_versions(reports_df, make_versioning(100)),
            build_history_sequentially(reports),
        )
        assert_same_rows(
            versions(reports_df, make_versioning(100), {"next": "position"}),
            build_history(reports),
        )
        expected_latest = [
            pick(row, "key position price version")
            for row in build_history(reports)
            if row["is_latest"]
        ]
        assert_same_rows(
            get_latest_versions(reports_df, make_versioning(100)), expected_latest
        )
