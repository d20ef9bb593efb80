"""Tests that the optimizations that reduce tuning cost do not change prices or models."""

from datetime import date
from statistics import median

from mandicast.operators import prices
from mandicast.operators.features import LABEL
from tests.support import create_df


def test_computes_exact_median_per_group_without_percentile_aggregate(spark, capsys):
    prices_by_market = {
        "one": [5e-324],
        "two": [3.0, 0.1],
        "odd": [9.0, 1.0, 1.0],
        "even": [8.0, 1.0, 2.0, 4.5],
    }
    rows = [
        (market, "gram", date(2025, 8, 7), price)
        for market, values in prices_by_market.items()
        for price in (*values, None, -1.0)
    ]
    modal_df = prices.modal_prices(
        create_df(
            spark,
            rows,
            "market_id string, crop_id string, reported_date date, modal_price double",
        )
    )
    assert {row.market_id: row.price_value for row in modal_df.collect()} == {
        market: median(prices_by_market[market]) for market in prices_by_market
    }
    modal_df.explain()
    plan = capsys.readouterr().out
    assert "median" not in plan and "percentile" not in plan
