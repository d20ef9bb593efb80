"""Tests for approximation error bounds, quality gates, table metadata and idempotent table creation."""

import calendar
from bisect import bisect_left, bisect_right
from collections import Counter

from mandicast.plans import audits, catalog, terms_sql
from mandicast.plans.gold_sql import GOLD_FEATURES
from mandicast.plans.history_sql import TYPED_PRICES
from mandicast.plans.silver_sql import MERGED_WEATHER
from mandicast.sources import layers
from mandicast.sources.storage import Warehouse
from tests.brute_force import files as slow_files
from tests.support import (
    assert_same_rows,
    parse_utc,
    collect_rows,
    run_duckdb_query,
    table_rows,
    write_tables,
)

CROP_ID_SQL = terms_sql.place_key("commodity_name")


def test_price_quantiles_are_within_rank_error_bound(spark, data_dir):
    groups = run_duckdb_query(
        data_dir,
        f"""SELECT {CROP_ID_SQL} AS crop, date_trunc('month', reported_date)::DATE AS month_start,
        list_sort(list(modal_price)) AS prices FROM ({TYPED_PRICES}) WHERE modal_price > 0 GROUP BY ALL""",
    )
    actual = {
        (row.crop_id, row.month_start): row
        for row in audits.approx_price_quantiles(spark, data_dir).collect()
    }
    assert len(actual) == len(groups)
    for group in groups:
        row, prices = actual[group["crop"], group["month_start"]], group["prices"]
        assert row.n_prices == len(prices)
        for quantile, value in ((0.01, row.p01), (0.5, row.p50), (0.99, row.p99)):
            ranks = range(
                bisect_left(prices, value) + 1, bisect_right(prices, value) + 1
            )
            assert (
                min(abs(rank - quantile * len(prices)) for rank in ranks)
                <= 0.005 * len(prices) + 1
            )


def test_market_coverage_is_exact_at_low_cardinality(spark, data_dir):
    exact_sql = f"""SELECT crop_id, coalesce(month, 'all') AS period, count(*) AS n_reports,
        count(DISTINCT (state_key, district_key, market_key)) AS approx_markets
        FROM (SELECT {CROP_ID_SQL} AS crop_id, strftime(reported_date, '%Y-%m') AS month, {terms_sql.IDENTITY_KEYS}
        FROM ({TYPED_PRICES})) GROUP BY crop_id, ROLLUP (month)"""
    assert_same_rows(
        audits.approx_market_coverage(spark, data_dir),
        run_duckdb_query(data_dir, exact_sql),
    )


def test_market_coverage_approximates_distinct_count_at_high_cardinality(
    spark, tmp_path
):
    common_fields = {"landed_at": parse_utc("2025-03-01"), "commodity_name": "Onion"}
    days = ("2025-01-01", "2025-02-01", "2025-02-02")
    reports = [
        dict(
            common_fields,
            report_id=n,
            market_name=f"m{n // 3}",
            reported_date=days[n % 3],
        )
        for n in range(60_000)
    ]
    rows = audits.approx_market_coverage(
        spark, write_tables(tmp_path, price_reports=reports)
    ).collect()
    (estimate,) = {row.approx_markets for row in rows}
    assert len(rows) == 3 and 19_000 < estimate < 21_000


def test_quality_gates_match_reference_for_all_layers(spark, data_dir):
    observed = [
        ("bronze_rows", f["file_path"], f["row_count"], 0.0)
        for f in slow_files.read_file_payloads(data_dir)
    ]
    day_counts = Counter(
        (row["market_id"], row["date_utc"].year * 12 + row["date_utc"].month - 1)
        for row in run_duckdb_query(data_dir, MERGED_WEATHER)
    )
    for market in {market for market, _ in day_counts}:
        market_months = [
            month for market_id, month in day_counts if market_id == market
        ]
        for month_index in range(min(market_months), max(market_months) + 1):
            year, month = month_index // 12, month_index % 12 + 1
            coverage = (
                day_counts[market, month_index] / calendar.monthrange(year, month)[1]
            )
            observed.append(
                ("silver_days", f"{market}/{year}-{month:02}", coverage, 0.5)
            )
    has_label = [
        row["target_pct_change_7d"] is not None
        for row in run_duckdb_query(data_dir, GOLD_FEATURES)
    ]
    observed.append(("gold_labels", "v1", sum(has_label) / len(has_label), 0.3))
    expected = [
        {
            "gate": gate,
            "subject": subject,
            "observed": float(value),
            "threshold": threshold,
            "passed": value > threshold,
        }
        for gate, subject, value, threshold in observed
    ]
    assert_same_rows(audits.check_quality_gates(spark, data_dir), expected)


def test_describe_tables_counts_nulls_and_stores_no_duplicates(
    spark, small_dir, awkward_dir, output_dir
):
    catalog.describe_tables(spark, small_dir, output_dir)
    metadata_df = catalog.describe_tables(spark, awkward_dir, output_dir)
    tables = {
        spec.name: table_rows(awkward_dir, spec.name)
        for spec in catalog.DESCRIBED_INPUTS
    }
    columns = metadata_df.collect()
    assert len(columns) == sum(len(rows[0]) for rows in tables.values())
    for column in columns:
        rows = tables[column.table_name]
        assert list(rows[0])[column.column_no - 1] == column.column_name
        assert (column.row_count, column.null_count) == (
            len(rows),
            sum(r[column.column_name] is None for r in rows),
        )
        assert column.description and (column.is_nullable or column.null_count == 0)
    warehouse = Warehouse(spark, output_dir)
    assert_same_rows(
        warehouse.table(layers.SCHEMA_REGISTRY).read().select(*metadata_df.columns),
        metadata_df,
    )
    assert warehouse.table(layers.TABLE_MANIFEST).read().dropna().count() == len(tables)


def test_create_layer_tables_is_idempotent_and_registers_tables(
    spark, small_dir, output_dir
):
    first, second = (
        collect_rows(
            catalog.create_layer_tables(spark, small_dir, output_dir, "layers")
        )
        for _ in range(2)
    )
    assert_same_rows(second, first)
    assert {row["layer"] for row in first} == {
        "bronze",
        "master",
        "silver",
        "gold",
        "metadata",
    }
    for row in first:
        assert spark.table(f"layers.{row['table_name']}").count() == row["row_count"]
    assert spark.table("layers.market_master").filter("country = 'IN'").count() == len(
        table_rows(small_dir, "markets")
    )
    assert (
        spark.table("layers.metadata_schema_registry")
        .filter("description IS NULL")
        .isEmpty()
    )
