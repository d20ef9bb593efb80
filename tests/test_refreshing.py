"""Tests that an incremental refresh processes only affected data and matches a full rebuild."""

from datetime import date, timedelta
from random import Random

import pytest
from mandicast.operators import features
from mandicast.operators.intervals import merged
from mandicast.operators.prices import fill_by_source
from mandicast.plans import gold, silver
from mandicast.sources import layers
from tests.support import assert_same_rows, parse_utc, create_df

CROP_PRICES_SCHEMA = (
    "market_id string, crop_id string, date_utc date, price_value double"
)
MARKETS_SCHEMA = "market_id string, market_name string, state_name string, district_name string, lat double, lon double"
SILVER_COLUMNS = {
    "prices": (
        layers.SILVER_PRICES,
        CROP_PRICES_SCHEMA,
        {"price_id": "id", "price_type": "modal"},
    ),
    "trades": (layers.SILVER_TRADES, CROP_PRICES_SCHEMA, {}),
    "futures": (
        layers.SILVER_FUTURES,
        "crop_id string, date_utc date, price_value double",
        {},
    ),
    "weather": (
        layers.SILVER_WEATHER,
        "market_id string, date_utc date, temperature_2m_mean double, precip_mm double",
        {"weather_id": "id", "cleaning_version": "v"},
    ),
}


def day(offset):
    return date(2025, 1, 1) + timedelta(offset)


def month_partition_paths(*months, prefix=""):
    return {f"{prefix}year_month=2025-{month:02}" for month in months}


def assert_gold_matches_full_rebuild(warehouse):
    prices_df, trades_df, futures_df, weather_df = (
        warehouse.table(spec).read() for spec in layers.LAYERS["silver"]
    )
    expected_df = features.gold_rows(
        fill_by_source(prices_df, trades_df, futures_df), weather_df, "v1"
    )
    assert_same_rows(gold.read_snapshot(warehouse), expected_df)


def capture_return_values(monkeypatch, module, name):
    """Patch the named function and return a list that collects the result of each call."""
    original_fn, results = getattr(module, name), []
    monkeypatch.setattr(
        module, name, lambda *args: results.append(original_fn(*args)) or results[-1]
    )
    return results


def test_merged_intervals_cover_same_days_without_overlap_or_adjacency(spark):
    rng = Random(1)
    intervals = [
        (rng.randrange(40), start, start + rng.randint(-2, 9))
        for start in rng.choices(range(60), k=300)
    ]
    rows = [(key, day(start), day(end)) for key, start, end in intervals] + [
        (0, None, day(1))
    ]
    merged_intervals = merged(
        create_df(spark, rows, "key int, first_day date, last_day date")
    ).collect()
    expected_days = {
        (key, day(offset))
        for key, start, end in intervals
        for offset in range(start, end + 1)
    }
    actual_days = [
        (key, start + timedelta(n))
        for key, start, end in merged_intervals
        for n in range((end - start).days + 1)
    ]
    assert sorted(actual_days) == sorted(expected_days)
    assert not expected_days & {
        (key, end + timedelta(1)) for key, _, end in merged_intervals
    }
