"""Point-in-time views for multiple as-of dates, built from a single pass over the reports.

Reports are applied in landing order, so the current version at any time is the one that had landed and was not
yet superseded. Parsing, versioning and matching therefore run once and are reused for every as-of date.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from mandicast.defaults import FEATURE_VERSION
from mandicast.operators import features, prices, reports, weather
from mandicast.operators.prices import SERIES_KEY
from mandicast.plans.views import Views
from mandicast.session import checkpointed, run_concurrently
from mandicast.sources.tables import FUTURES_QUOTES

_VERSION_COLUMNS = (*SERIES_KEY, "reported_date", "landed_at", "superseded_at")
# Lookback window for all weather features except the dry spell, plus the extra days needed for gap filling.
_WEATHER_LOOKBACK = timedelta(features.ROLLING_DAYS - 1 + weather.MAX_FILL_GAP_DAYS)


class PointInTimeViews:
    """As-of queries over the report history of ``views``. Only prices are available if ``with_weather`` is false."""

    def __init__(self, views: Views, with_weather: bool = True) -> None:
        markets = views.markets
        self._quotes = views.table(FUTURES_QUOTES)
        self._spark = markets.sparkSession

        def build_price_versions() -> DataFrame:
            matched_df = prices.match_prices(
                reports.price_history(views.typed_prices), markets
            )
            return checkpointed(matched_df.select(*_VERSION_COLUMNS, "modal_price"))

        def build_trade_versions() -> DataFrame:
            matched_df = prices.match_trades(
                reports.build_trade_history(views.typed_trades), markets
            )
            return checkpointed(
                matched_df.select(*_VERSION_COLUMNS, "price_value", "problem")
            )

        def build_weather_versions() -> DataFrame:
            # Features don't track source file lineage, so the path can be blanked.
            return checkpointed(
                reports.build_weather_history(views.typed_weather).withColumn(
                    "file_path", lit("")
                )
            )

        self._prices, self._trades, self._readings, self._places = run_concurrently(
            self._spark,
            build_price_versions,
            build_trade_versions,
            lambda: build_weather_versions() if with_weather else None,
            lambda: checkpointed(views.places) if with_weather else None,
        )

    def filled_prices(
        self, as_of_date: date | None = None, start_date: date | None = None
    ) -> DataFrame:
        """Return daily prices as of the end of a UTC day (default: latest), optionally from ``start_date`` onward."""
        quotes = (
            self._quotes.filter(col("trade_date") <= as_of_date)
            if as_of_date
            else self._quotes
        )
        matched_prices = _filter_as_of(self._prices, as_of_date)
        matched_trades = _filter_as_of(self._trades, as_of_date)
        if start_date:
            return prices.fill_since(
                matched_prices, matched_trades, prices.daily_futures(quotes), start_date
            )
        modal_prices = prices.modal_prices(matched_prices)
        spot_prices = prices.daily_trades(matched_trades)
        return prices.fill_by_source(
            modal_prices, spot_prices, prices.daily_futures(quotes)
        )

    def gold(self, as_of_date: date, start_date: date | None = None) -> DataFrame:
        """Return the gold rows as of the end of a UTC day, optionally from ``start_date`` onward."""
        feature_inputs = run_concurrently(
            self._spark,
            lambda: self.filled_prices(as_of_date, start_date),
            lambda: weather.clean_weather(self._merged_weather(as_of_date, start_date)),
        )
        return features.gold_rows(*feature_inputs, FEATURE_VERSION)

    def _merged_weather(self, as_of_date: date, start_date: date | None) -> DataFrame:
        """Aggregate weather by market. Dry spells are unbounded, so markets with no recent rain use full history."""
        readings = _filter_as_of(self._readings, as_of_date)
        date_col = col("date_utc")
        if not start_date:
            return weather.aggregate_by_market(readings, self._places)
        is_recent = date_col >= start_date - _WEATHER_LOOKBACK
        recent_df = checkpointed(
            weather.aggregate_by_market(readings.filter(is_recent), self._places)
        )
        rainy_days = recent_df.filter((col("precip_mm") > 0) & (date_col <= start_date))
        dry_market_points = checkpointed(
            self._places.join(rainy_days, "market_id", "left_anti")
        )
        return recent_df.unionByName(
            weather.aggregate_by_market(readings.filter(~is_recent), dry_market_points)
        )


def _filter_as_of(versions: DataFrame, as_of_date: date | None) -> DataFrame:
    landed_at = col("landed_at")
    superseded_at = col("superseded_at")
    if not as_of_date:
        return versions.filter(superseded_at.isNull())
    end_of_day = datetime.combine(as_of_date + timedelta(days=1), time(), UTC)
    return versions.filter(
        (landed_at < end_of_day)
        & (superseded_at.isNull() | (superseded_at >= end_of_day))
    )
