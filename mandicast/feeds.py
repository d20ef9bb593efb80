"""Record definitions for each JSON feed, used to configure the shared bronze ingestion logic."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column

from mandicast.functions.dates import price_date, trade_date, weather_date

PRICE_MEASURES = ("arrivals", "min_price", "max_price", "modal_price")
TRADE_MEASURES = (
    "min_price",
    "modal_price",
    "max_price",
    "commodity_arrivals",
    "commodity_traded",
)

# Daily variables of the weather service, in response order.
WEATHER_MEASURES = (
    "temperature_2m_mean",
    "temperature_2m_max",
    "temperature_2m_min",
    "cloud_cover_mean",
    "relative_humidity_2m_max",
    "relative_humidity_2m_min",
    "relative_humidity_2m_mean",
    "wind_speed_10m_max",
    "wind_speed_10m_min",
    "wind_speed_10m_mean",
    "wet_bulb_temperature_2m_min",
    "wet_bulb_temperature_2m_max",
    "wet_bulb_temperature_2m_mean",
    "wind_direction_10m_dominant",
    "rain_sum",
    "precipitation_sum",
)

# Suffix of weather files that contain forecasts rather than observations.
FORECAST_SUFFIX = "_forecast.json"

# Optional per-record fetch time and response id. When present, they take precedence over the file timestamp.
FETCH_TIME_FIELD = "_fetched_at_us"
FETCH_ID_FIELD = "_fetch_id"


@dataclass(frozen=True)
class Feed:
    """Configuration for a JSON source. ``name`` matches its directory in the landing zone."""

    name: str
    date_field: str
    read_date: Callable[[Column], Column]
    measures: tuple[str, ...]
    # A record is complete only if all filled_fields are non-empty and all present_fields exist.
    filled_fields: tuple[str, ...] = ()
    present_fields: tuple[str, ...] = ()
    # A record is rejected if any of these fields is blank.
    name_fields: tuple[str, ...] = ()
    # Whether measures may be strings such as "2,425" as well as JSON numbers.
    text_measures: bool = True
    # Maps column names to source JSON fields where the two differ.
    renamed: Mapping[str, str] | None = None

    def field(self, column: str) -> str:
        """Return the source JSON field for ``column``."""
        return (self.renamed or {}).get(column, column)


PRICES = Feed(
    name="prices",
    date_field="reported_date",
    read_date=price_date,
    measures=PRICE_MEASURES,
    filled_fields=(
        "state_name",
        "district_name",
        "market_name",
        "commodity_name",
        "reported_date",
    ),
    name_fields=("market_name", "commodity_name"),
    renamed={"commodity_group": "group"},
)
TRADES = Feed(
    name="trades",
    date_field="created_at",
    read_date=trade_date,
    measures=TRADE_MEASURES,
    filled_fields=("state", "apmc", "commodity", "created_at"),
    renamed={
        "state_name": "state",
        "trade_status": "status",
        "commodity_uom": "Commodity_Uom",
    },
)
WEATHER = Feed(
    name="weather",
    date_field="date",
    read_date=weather_date,
    measures=WEATHER_MEASURES,
    present_fields=WEATHER_MEASURES,
    text_measures=False,
)

JSON_FEEDS = {feed.name: feed for feed in (PRICES, TRADES, WEATHER)}

# Futures reports are CSV files and need no correction tracking.
FUTURES = "futures"
ALL_FEEDS = (*JSON_FEEDS, FUTURES)
