"""Tests for the query plan properties that jobs need to perform at scale."""

import re

import pytest

from mandicast import session
from mandicast.plans import audits, cleaning, extracts, gold, history, silver
from tests.support import configured

# Simulate a cluster run, where no input is small enough to be broadcast in the initial plan.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(job):
        with configured(spark, NO_BROADCAST_CONF):
            job(spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job", [silver.fill_prices_by_source, audits.flag_extreme_prices]
)
def test_prices_are_never_shuffled_by_crop(plan_of, job):
    assert not re.search(r"hashpartitioning\(crop_id", plan_of(job))


def test_market_lookup_does_not_shuffle_weather_readings(plan_of):
    assert not re.search(
        r"hashpartitioning\([^,]*lat#[^,]*, [^,]*lon#[^,]*, \d+\)",
        plan_of(silver.median_merge_weather),
    )


def test_market_lookup_does_not_shuffle_prices_or_trades(plan_of):
    assert "hashpartitioning(state_key" not in plan_of(silver.fill_prices_by_source)


def test_price_history_uses_one_shuffle_and_one_sort(plan_of):
    plan = plan_of(history.price_version_history)
    assert (plan.count("ENSURE_REQUIREMENTS"), plan.count("+- Sort")) == (1, 1)


def test_features_compute_only_the_two_required_medians(plan_of):
    aggregate_lines = [
        line
        for line in plan_of(gold.market_weather_features).splitlines()
        if "partial_collect_list" in line
    ]
    assert "".join(aggregate_lines).count("partial_collect_list") == 2


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    assert "ReadSchema: struct<market_name:string>" in plan_of(cleaning.normalize_names)
    assert "EqualTo(page_kind,station_week)" in plan_of(extracts.unpivot_station_tables)
