"""Tests that building the silver and gold layers uses as few shuffles as possible."""

import re
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from mandicast.feeds import WEATHER_MEASURES
from mandicast.operators import features, prices, reports
from mandicast.plans import silver
from mandicast.plans.views import Views
from tests.support import parse_utc, configured, create_df, write_tables

DAYS = [date(2025, 6, 1) + timedelta(offset) for offset in range(92)]
PLACE = {"state_name": "Goa", "district_name": "North", "market_name": "Rupa"}
PRICES_SCHEMA = "market_id string, crop_id string, date_utc date, price_value double"
WEATHER_SCHEMA = "market_id string, date_utc date, temperature_2m_mean double, precip_mm double, percent_imputed double"


@pytest.fixture
def shuffles(capsys):
    def get_shuffles(df):
        capsys.readouterr()
        df.explain()
        return re.findall(
            r"Exchange (\w+partitioning\(.*), \d+\)",
            re.sub(r"#\d+L?", "", capsys.readouterr().out),
        )

    return get_shuffles


def test_silver_prices_are_aggregated_and_written_with_one_shuffle(
    spark, tmp_path, output_dir, monkeypatch, shuffles
):
    report = PLACE | {
        "landed_at": parse_utc("2025-09-01"),
        "commodity_name": "Gram",
        "modal_price": "10",
        "arrivals": "2",
    }
    rows = [
        report | {"report_id": report_id, "reported_date": str(day)}
        for report_id, day in enumerate(DAYS)
    ]
    input_dir = write_tables(
        tmp_path, price_reports=rows, markets=[PLACE | {"market_id": "a"}]
    )
    original_save = DataFrameWriter.save
    written_dfs = {}

    def spy_save(writer, path):
        written_dfs[Path(path).name] = writer._df
        original_save(writer, path)

    monkeypatch.setattr(DataFrameWriter, "save", spy_save)
    monkeypatch.setattr(silver, "_MOST_TASK_ROWS", 25, raising=False)
    silver_df = silver.build_silver_prices(spark, input_dir, output_dir)
    assert sorted(row[2:5] for row in silver_df.collect()) == [
        (day, *value) for day in DAYS for value in (("arrival", 2.0), ("modal", 10.0))
    ]
    assert len(shuffles(written_dfs["silver_prices_daily"])) == 1
    assert len(silver_df.inputFiles()) <= 6


def test_label_weather_join_reuses_existing_partitioning(spark, shuffles):
    market_prices = [("a", "gram", day, 10.0) for day in DAYS[:4]] + [
        ("b", "gram", DAYS[1], 10.0)
    ]
    market_prices = create_df(spark, market_prices, PRICES_SCHEMA)
    empty_df = create_df(spark, [], PRICES_SCHEMA)
    weather_rows = [
        ("a", DAYS[0], 20.0, 1.0, 0.0),
        ("a", DAYS[1], 22.0, 0.0, 0.0),
        ("a", DAYS[3], 30.0, 0.0, 0.0),
    ]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        gold_df = features.gold_rows(
            prices.fill_by_source(market_prices, empty_df, empty_df),
            create_df(spark, weather_rows, WEATHER_SCHEMA),
            "v1",
        )
        assert shuffles(gold_df) == ["hashpartitioning(market_id"] * 2
    assert sorted(
        gold_df.select(
            "market_id", "date_utc", "temp_roll_30", "days_since_rain"
        ).collect()
    ) == [
        ("a", DAYS[0], 20.0, 0),
        ("a", DAYS[1], 21.0, 1),
        ("a", DAYS[2], None, None),
        ("a", DAYS[3], 24.0, 3),
        ("b", DAYS[1], None, None),
    ]


def test_readings_for_same_location_and_month_are_versioned_in_one_partition(
    spark, tmp_path
):
    reading = {
        "landed_at": parse_utc("2025-09-01"),
        "file_path": "a.json",
        "lat": 15.0,
    } | dict.fromkeys(WEATHER_MEASURES, 1.0)
    signed_zero_rows = [
        {"reading_date": str(day), "lon": lon}
        for day in DAYS[:30]
        for lon in (0.0, -0.0)
    ]
    rows = [
        reading | row | {"reading_id": reading_id}
        for reading_id, row in enumerate(signed_zero_rows)
    ]
    views = Views(spark, write_tables(tmp_path, weather_readings=rows))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_ids = (
            reports.current_weather(views.typed_weather)
            .selectExpr("spark_partition_id()")
            .collect()
        )
    assert (len(partition_ids), len(set(partition_ids))) == (30, 1)
