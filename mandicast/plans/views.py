"""Lazy DataFrame views of each layer over the input tables. Jobs build only the views they need."""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mandicast.defaults import FEATURE_VERSION
from mandicast.operators import features, markets, prices, reports, weather
from mandicast.session import checkpointed, run_concurrently, repartition_if_small
from mandicast.sources import tables
from mandicast.sources.layers import MARKET_MASTER
from mandicast.sources.storage import TableSpec, Warehouse


def read_known_markets(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Read the market master, plus any rows of the ``markets`` table whose identity key and ID are both new."""
    input_df = tables.read_table(warehouse.spark, data_dir, tables.MARKETS)
    master_table = warehouse.table(MARKET_MASTER)
    if not master_table.exists():
        return input_df
    master_df = master_table.read().select(*input_df.columns)
    new_df = markets.with_identity_keys(input_df).join(
        markets.with_identity_keys(master_df),
        list(markets.IDENTITY_COLUMNS),
        "left_anti",
    )
    return master_df.unionByName(
        new_df.join(master_df, "market_id", "left_anti").select(*input_df.columns)
    )


class Views:
    """DataFrames derived from the input tables, optionally as of the ``landed_before`` cutoff.

    If a ``warehouse`` is given, rows are matched against its market master as well as the ``markets`` table.
    Futures have no landing timestamp, so the cutoff does not apply to them.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        warehouse: Warehouse | None = None,
        landed_before: datetime | None = None,
    ) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._warehouse = warehouse
        self._landed_before = landed_before

    def table(self, spec: TableSpec) -> DataFrame:
        """Read an input table, excluding rows that landed at or after the cutoff."""
        df = tables.read_table(self._spark, self._data_dir, spec)
        if self._landed_before and "landed_at" in spec.schema.names:
            return df.filter(col("landed_at") < self._landed_before)
        return df

    @cached_property
    def markets(self) -> DataFrame:
        return (
            read_known_markets(self._warehouse, self._data_dir)
            if self._warehouse
            else self.table(tables.MARKETS)
        )

    @cached_property
    def typed_prices(self) -> DataFrame:
        return reports.parse_price_reports(
            repartition_if_small(self.table(tables.PRICE_REPORTS))
        )

    @cached_property
    def typed_trades(self) -> DataFrame:
        return reports.parse_trade_reports(self.table(tables.TRADE_REPORTS))

    @cached_property
    def typed_weather(self) -> DataFrame:
        return reports.parse_weather_readings(self.table(tables.WEATHER_READINGS))

    @cached_property
    def current_prices(self) -> DataFrame:
        return reports.current_prices(self.typed_prices)

    @cached_property
    def current_trades(self) -> DataFrame:
        return reports.current_trades(self.typed_trades)

    @cached_property
    def current_weather(self) -> DataFrame:
        return reports.current_weather(self.typed_weather)

    @cached_property
    def places(self) -> DataFrame:
        return markets.find_nearest_markets(
            self.table(tables.WEATHER_READINGS), self.markets
        )

    @cached_property
    def matched_prices(self) -> DataFrame:
        return prices.match_prices(self.current_prices, self.markets)

    @cached_property
    def modal_prices(self) -> DataFrame:
        return prices.modal_prices(self.matched_prices)

    @cached_property
    def daily_trades(self) -> DataFrame:
        return prices.daily_trades(
            prices.match_trades(self.current_trades, self.markets)
        )

    @cached_property
    def daily_futures(self) -> DataFrame:
        return prices.daily_futures(self.table(tables.FUTURES_QUOTES))

    @cached_property
    def filled_prices(self) -> DataFrame:
        return prices.fill_by_source(
            self.modal_prices, self.daily_trades, self.daily_futures
        )

    @cached_property
    def merged_weather(self) -> DataFrame:
        readings, point_mapping = run_concurrently(
            self._spark, lambda: self.current_weather, lambda: checkpointed(self.places)
        )
        return weather.aggregate_by_market(readings, point_mapping)

    @cached_property
    def clean_weather(self) -> DataFrame:
        return weather.clean_weather(self.merged_weather)

    def gold(self, feature_version: str = FEATURE_VERSION) -> DataFrame:
        """Return the gold rows. Prices and weather each trigger small eager jobs, so they are built concurrently."""
        feature_inputs = run_concurrently(
            self._spark, lambda: self.filled_prices, lambda: self.clean_weather
        )
        return features.gold_rows(*feature_inputs, feature_version)
