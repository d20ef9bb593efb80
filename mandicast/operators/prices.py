"""Daily prices per market and crop from modal prices, trades and futures, all in INR per quintal.

Daily futures have one row per crop and day, regardless of the number of markets. They are broadcast after a size
check to avoid shuffling prices by crop, a skewed key: one crop can account for a tenth of the rows. Aggregation
groups contain only current rows, so their size is bounded by the varieties, grades and spellings of one crop in
one market on one day.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    date_add,
    date_sub,
    explode,
    get,
    greatest,
    lead,
    least,
    lit,
    min_by,
    shiftright,
    sort_array,
    when,
)

from mandicast.functions.dates import date_spine, month_start
from mandicast.functions.numbers import to_price_per_quintal
from mandicast.functions.states import state_key
from mandicast.functions.text import null_as_empty, place_key
from mandicast.operators.frames import filter_without_pushdown, union_batches
from mandicast.operators.markets import (
    IDENTITY_COLUMNS,
    get_canonical_market_ids,
    with_identity_keys,
)
from mandicast.operators.medians import exact_medians
from mandicast.session import broadcast_if_small, checkpointed

SERIES_KEY = ("market_id", "crop_id")
CROP_DAY_KEY = (*SERIES_KEY, "date_utc")
PRICE_UNIT = "quintal"


def match_prices(prices: DataFrame, markets: DataFrame) -> DataFrame:
    """Add ``crop_id`` and ``market_id`` to current prices. ``market_id`` is null for unmatched rows."""
    keyed = with_identity_keys(prices).withColumn(
        "crop_id", null_as_empty(place_key("commodity_name"))
    )
    return keyed.join(
        broadcast_if_small(get_canonical_market_ids(markets)),
        list(IDENTITY_COLUMNS),
        "left",
    )


def daily_prices(matched: DataFrame) -> DataFrame:
    """Aggregate prices across varieties, grades and spellings to one row per market, crop, day and price type."""

    def positive_or_null(name: str) -> Column:
        return when(col(name) > 0, col(name))

    aggregations = {
        "modal": _group_median(positive_or_null("modal_price")),
        "min": F.min(positive_or_null("min_price")),
        "max": F.max(positive_or_null("max_price")),
        "arrival": F.sum(when(col("arrivals") >= 0, col("arrivals"))),
    }
    aggregated = _group_by_crop_day(matched).agg(
        F.max("landed_at").alias("source_ts"),
        *(expr.alias(name) for name, expr in aggregations.items()),
    )
    unpivoted = aggregated.unpivot(
        [*CROP_DAY_KEY, "source_ts"], list(aggregations), "price_type", "price_value"
    )
    return unpivoted.dropna(subset="price_value").select(
        *CROP_DAY_KEY,
        "price_type",
        "price_value",
        lit(PRICE_UNIT).alias("price_unit"),
        "source_ts",
    )


def modal_prices(matched: DataFrame) -> DataFrame:
    """Compute only the modal prices of ``daily_prices``, avoiding the cost of the other price types."""
    valid_prices = matched.filter(col("modal_price") > 0)
    return _group_by_crop_day(valid_prices).agg(
        _group_median(col("modal_price")).alias("price_value")
    )


def match_trades(trades: DataFrame, markets: DataFrame) -> DataFrame:
    """Add market, crop and ``price_value`` to current trades, with any rejection reason in ``problem``.

    Trade yards have no district, so a yard matches only if its name occurs in exactly one district of its state.
    """
    yard_lookup = (
        get_canonical_market_ids(markets)
        .groupBy("state_key", "market_key")
        .agg(F.min("market_id").alias("market_id"), F.count("*").alias("districts"))
    )
    keyed = trades.withColumns(
        {
            "state_key": state_key("state_name"),
            "market_key": null_as_empty(place_key("apmc")),
            "crop_id": null_as_empty(place_key("commodity")),
            "price_value": to_price_per_quintal("modal_price", "commodity_uom"),
        }
    )
    rejection_reason = (
        when(col("market_id").isNull(), "unmatched_yard")
        .when(col("districts") > 1, "ambiguous_yard")
        .when(coalesce("modal_price", lit(0.0)) <= 0, "no_price")
        .when(col("price_value").isNull(), "unknown_unit")
        .when(col("crop_id") == "", "no_crop")
    )
    return keyed.join(
        broadcast_if_small(yard_lookup), ["state_key", "market_key"], "left"
    ).withColumn("problem", rejection_reason)


def daily_trades(matched: DataFrame) -> DataFrame:
    """Return the median price and count of valid trades per market, crop and day."""
    valid_trades = filter_without_pushdown(matched, col("problem").isNull())
    median = _group_median(col("price_value")).alias("price_value")
    return _group_by_crop_day(valid_trades).agg(median, F.count("*").alias("n_trades"))


def trade_problems(matched: DataFrame) -> DataFrame:
    """Count rejected trades by rejection reason, yard and unit."""
    rejected_trades = matched.dropna(subset="problem")
    return rejected_trades.groupBy(
        "problem", "state_name", "apmc", "commodity_uom"
    ).count()


def filter_usable_futures(quotes: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return futures quotes that have a crop, a date and a price per quintal. Options are excluded."""
    is_priced_future = (col("contract_type") == "FUT") & (col("price_value") > 0)
    converted = quotes.filter(is_priced_future).select(
        place_key("crop_name").alias("crop_id"),
        col("trade_date").alias("date_utc"),
        to_price_per_quintal("price_value", "price_unit").alias("price_value"),
        *passthrough_columns,
    )
    return converted.dropna()


def daily_futures(quotes: DataFrame) -> DataFrame:
    """Return the median futures price per crop and day, after dropping exact duplicate quotes."""
    grouped = filter_usable_futures(quotes.distinct()).groupBy("crop_id", "date_utc")
    return grouped.agg(F.median("price_value").alias("price_value"))


def fill_by_source(
    modal: DataFrame, trades: DataFrame, futures: DataFrame
) -> DataFrame:
    """Select one price per market, crop and day from the first available source, recorded in ``price_source``.

    Futures are not market-specific, so they only fill gaps between a series' spot prices. Each spot price is
    exploded into the days up to the next one, limited to the date range of its crop's quotes. Rows are
    repartitioned by market, and that partitioning is reused for labels and the weather join.
    """
    candidates = union_batches(
        source.select(*CROP_DAY_KEY, col("price_value").alias(name))
        for name, source in (("prices", modal), ("trades", trades))
    )
    next_day = lead("date_utc").over(
        Window.partitionBy(*SERIES_KEY).orderBy("date_utc")
    )
    spot_prices = (
        candidates.repartition("market_id")
        .groupBy(*CROP_DAY_KEY)
        .agg(F.max("prices").alias("prices"), F.max("trades").alias("trades"))
        .withColumn("next_day", next_day)
        .withColumnRenamed("date_utc", "spot_day")
    )
    crop_window = Window.partitionBy("crop_id")
    quote_bounds = {
        "first_quote": F.min("date_utc").over(crop_window),
        "last_quote": F.max("date_utc").over(crop_window),
    }
    futures = broadcast_if_small(
        futures.select("crop_id", "date_utc", "price_value").withColumns(quote_bounds)
    )
    quote_ranges = futures.filter("date_utc = first_quote").select(
        "crop_id", *quote_bounds
    )
    gap_days = date_spine(
        greatest(date_add("spot_day", 1), "first_quote"),
        least(date_sub("next_day", 1), "last_quote"),
    )
    spot_day_array = array("spot_day")
    can_fill = col("next_day").isNotNull() & col("first_quote").isNotNull()
    days = coalesce(when(can_fill, concat(spot_day_array, gap_days)), spot_day_array)

    is_gap = col("date_utc") != col("spot_day")
    value = when(is_gap, col("price_value")).otherwise(coalesce("prices", "trades"))
    source = (
        when(is_gap, "futures")
        .when(col("prices").isNull(), "trades")
        .otherwise("prices")
    )
    return (
        spot_prices.join(quote_ranges, "crop_id", "left")
        .withColumn("date_utc", explode(days))
        .join(futures.drop(*quote_bounds), ["crop_id", "date_utc"], "left")
        .select(*CROP_DAY_KEY, value.alias("price_value"), source.alias("price_source"))
        .dropna(subset="price_value")
    )


def fill_since(
    matched: DataFrame, trades: DataFrame, futures: DataFrame, first_day: date
) -> DataFrame:
    """Compute ``fill_by_source`` from ``first_day`` onwards, given matched prices and trades.

    Earlier rows only establish that a series has started and can be filled from futures, so they are replaced
    by one placeholder row with a null price on the day before ``first_day``.
    """
    is_recent = col("reported_date") >= first_day
    previous_day = first_day - timedelta(days=1)
    valid_sources = matched.filter(
        "market_id IS NOT NULL AND modal_price > 0"
    ), trades.filter("problem IS NULL")
    existing_series = union_batches(
        df.filter(~is_recent).select(*SERIES_KEY) for df in valid_sources
    ).distinct()
    modal = union_batches(
        [
            modal_prices(matched.filter(is_recent)),
            existing_series.withColumn("date_utc", lit(previous_day)),
        ]
    )
    return fill_by_source(
        modal,
        daily_trades(trades.filter(is_recent)),
        futures.filter(col("date_utc") > previous_day),
    )


def fill_intervals(
    modal: DataFrame,
    trades: DataFrame,
    futures: DataFrame,
    fillable_intervals: DataFrame,
) -> DataFrame:
    """Compute the prices of ``fill_by_source`` for partial series, given the intervals that futures may fill."""
    quotes = fillable_intervals.join(
        broadcast_if_small(futures.select("crop_id", "date_utc", "price_value")),
        "crop_id",
    )
    sources = (
        modal,
        trades,
        quotes.filter(col("date_utc").between(col("first_day"), col("last_day"))),
    )
    candidates = union_batches(
        df.withColumn("choice", lit(priority)) for priority, df in enumerate(sources)
    )
    return (
        candidates.repartition(*SERIES_KEY)
        .groupBy(*CROP_DAY_KEY)
        .agg(min_by("price_value", "choice").alias("price_value"))
    )


def source_agreement(
    modal: DataFrame, trades: DataFrame, futures: DataFrame
) -> DataFrame:
    """Compare trade and futures prices with same-day modal prices, per crop, month and source."""

    def select_price_as(
        name: str, source: DataFrame, join_keys: tuple[str, ...]
    ) -> DataFrame:
        return source.select(*join_keys, col("price_value").alias(name))

    price_pairs = (
        modal.join(
            select_price_as("trades", trades, CROP_DAY_KEY), list(CROP_DAY_KEY), "left"
        )
        .join(
            broadcast_if_small(select_price_as("futures", futures, CROP_DAY_KEY[1:])),
            list(CROP_DAY_KEY[1:]),
            "left",
        )
        .unpivot(
            [*CROP_DAY_KEY, "price_value"],
            ["trades", "futures"],
            "price_source",
            "other",
        )
        .dropna(subset="other")
    )
    ratio = (col("other") / col("price_value")).alias("ratio")
    month = month_start("date_utc").alias("month_start")
    ratios = checkpointed(price_pairs.select(*SERIES_KEY, month, "price_source", ratio))

    key_columns = ["crop_id", "month_start", "price_source"]
    stats = ratios.groupBy(*key_columns).agg(
        F.count("*").alias("n_pairs"),
        count_distinct("market_id").alias("n_markets"),
        avg(F.abs(col("ratio") - 1)).alias("mean_abs_gap"),
    )
    # Each group spans all markets and nearly all its ratios are distinct, so use exact_medians to limit memory.
    return stats.join(exact_medians(ratios, key_columns, "ratio"), key_columns).select(
        *key_columns,
        "n_pairs",
        "n_markets",
        col("median").alias("median_ratio"),
        "mean_abs_gap",
    )


def _group_median(price: Column) -> Column:
    """Compute the median from a sorted array of the group's prices.

    Most groups have one or two prices, so collecting them is far cheaper than Spark's ``median`` aggregation buffer.
    """
    sorted_prices = sort_array(collect_list(price))
    count = F.count(price).cast("int")
    low, high = (get(sorted_prices, shiftright(n, 1)) for n in (count - 1, count))
    return when(low == high, low).otherwise(low / 2 + high / 2)


def _group_by_crop_day(matched: DataFrame) -> GroupedData:
    with_market = matched.dropna(subset="market_id").withColumnRenamed(
        "reported_date", "date_utc"
    )
    return with_market.groupBy(*CROP_DAY_KEY)
