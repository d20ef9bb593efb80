"""Date intervals per key, stored as key columns plus inclusive ``first_day`` and ``last_day`` bounds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    date_from_unix_date,
    datediff,
    lit,
)

from mandicast.functions.dates import month_start
from mandicast.operators.frames import union_batches
from mandicast.session import counted_for_join

BOUND_COLUMNS = ("first_day", "last_day")

# Further from the Unix epoch than any date with a four-digit year.
_UNBOUNDED_DAYS = 10**7


def end_of_time() -> Column:
    """Return a sentinel date later than any real date."""
    return date_from_unix_date(lit(_UNBOUNDED_DAYS))


def between(
    df: DataFrame, first_day: Column, last_day: Column, *key_columns: str
) -> DataFrame:
    """Build one interval per row. An interval with reversed or null bounds is empty."""
    return df.select(
        *key_columns, first_day.alias("first_day"), last_day.alias("last_day")
    )


def single_day_intervals(df: DataFrame, *key_columns: str) -> DataFrame:
    """Build a one-day interval from each row's ``date_utc``."""
    return between(df, col("date_utc"), col("date_utc"), *key_columns)


def unbounded_intervals(df: DataFrame, *key_columns: str) -> DataFrame:
    """Build an interval covering all dates for each row's key."""
    return between(
        df, date_from_unix_date(lit(-_UNBOUNDED_DAYS)), end_of_time(), *key_columns
    )


def shift_intervals(
    intervals: DataFrame, start_offset: int, end_offset: int
) -> DataFrame:
    """Shift the start and end of each interval forward by the given offsets, in days."""
    return intervals.withColumns(
        {
            bound: date_add(bound, days)
            for bound, days in zip(BOUND_COLUMNS, (start_offset, end_offset))
        }
    )


def expand_to_months(intervals: DataFrame) -> DataFrame:
    """Expand each interval to the full calendar months it overlaps."""
    return intervals.withColumns(
        {"first_day": month_start("first_day"), "last_day": F.last_day("last_day")}
    )


def merged(intervals: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent intervals per key.

    Aggregating to one row per start date first bounds each window partition by the number of calendar days.
    """
    key_columns = [name for name in intervals.columns if name not in BOUND_COLUMNS]
    non_empty = intervals.filter("first_day <= last_day")
    longest_per_start = non_empty.groupBy(*key_columns, "first_day").agg(
        F.max("last_day").alias("last_day")
    )
    window = Window.partitionBy(*key_columns).orderBy("first_day")
    max_previous_end = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flag = longest_per_start.withColumn(
        "is_apart", datediff("first_day", max_previous_end) > 1
    )
    contiguous_groups = with_gap_flag.withColumn(
        "run", count_if("is_apart").over(window)
    ).groupBy(*key_columns, "run")
    return contiguous_groups.agg(
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")
    ).drop("run")


class Scope:
    """A union of intervals with the same key columns, computed once and used to filter rows. Falsy if empty."""

    def __init__(self, *parts: DataFrame) -> None:
        self.intervals, self._count = counted_for_join(merged(union_batches(parts)))

    def __bool__(self) -> bool:
        return self._count > 0

    def within(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key and ``date_utc`` are in the scope."""
        return self._joined(df, "left_semi") if self else df.limit(0)

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows that are not in the scope."""
        return self._joined(df, "left_anti") if self else df

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        columns = self.intervals.columns
        key_conditions = [
            col(name) == col(f"scope_{name}")
            for name in columns
            if name not in BOUND_COLUMNS
        ]
        in_interval = col("date_utc").between(
            col("scope_first_day"), col("scope_last_day")
        )
        return df.join(
            self.intervals.toDF(*(f"scope_{name}" for name in columns)),
            [*key_conditions, in_interval],
            how,
        )
