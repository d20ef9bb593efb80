"""Parse file payloads into records with row numbers, quality flags, rejection reasons and lineage.

All transformations are row-level, so parsing and validation require no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    lit,
    map_contains_key,
    size,
    when,
)

from mandicast.feeds import JSON_FEEDS, Feed
from mandicast.functions.hashing import content_hash
from mandicast.functions.numbers import price_number
from mandicast.functions.text import collection_literal, is_blank, null_as_empty
from mandicast.sources.strict_json import parse_json_items

WHOLE_FILE = -1
ITEM_SOURCE_COLUMNS = ("file_path", "feed", "payload_state")


def split_payloads(files: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Split captured files into records and malformed lines; see ``parse_json_items`` for the schema.

    Records are numbered in ``source_row_number``. A file with no records yields one file-level placeholder
    item, so no file is dropped. ``ITEM_SOURCE_COLUMNS`` and ``extra_columns`` are passed through.
    """
    items = parse_json_items(files, [*ITEM_SOURCE_COLUMNS, *extra_columns])
    is_blank_line = col("line_index").isNotNull() & is_blank("item_text")
    return items.filter(~is_blank_line).withColumnRenamed(
        "record_no", "source_row_number"
    )


def with_quality_flags(records: DataFrame) -> DataFrame:
    """Add ``has_nulls``, ``is_complete`` and ``null_field_count``, based on raw values before casting."""
    fields = col("fields")

    def is_absent(name: Column) -> Column:
        return ~map_contains_key(fields, name)

    def count_missing(feed: Feed) -> Column:
        empty_fields = _filter_names(
            feed.filled_fields, lambda name: null_as_empty(fields[name]) == ""
        )
        return size(empty_fields) + size(_filter_names(feed.present_fields, is_absent))

    def count_nulls(feed: Feed) -> Column:
        return size(
            _filter_names(
                feed.measures, lambda name: fields[name].isNull() & ~is_absent(name)
            )
        )

    with_counts = records.withColumns(
        {"missing": _by_feed(count_missing), "nulls": _by_feed(count_nulls)}
    )
    return with_counts.withColumns(
        {
            "has_nulls": col("nulls") > 0,
            "is_complete": col("missing") == 0,
            "null_field_count": col("missing") + col("nulls"),
        }
    ).drop("missing", "nulls")


def with_validation_results(items: DataFrame) -> DataFrame:
    """Add ``record_date``, ``item_index`` and the rejection ``reason`` (null for valid records)."""
    fields = col("fields")
    row_number = col("source_row_number")
    date_text = _by_feed(lambda feed: fields[feed.date_field])
    blank_names = _by_feed(
        lambda feed: _filter_names(
            feed.name_fields, lambda name: is_blank(fields[name])
        )
    )
    reason = (
        when(col("payload_state") != "ok", "payload_error")
        .when(col("item_index") == WHOLE_FILE, "no_records")
        .when(row_number.isNull(), "broken_line")
        .when(fields.isNull(), "not_object")
        .when(null_as_empty(date_text) == "", "missing_date")
        .when(col("record_date").isNull(), "bad_date")
        .when(size(blank_names) > 0, "missing_name")
    )
    indexed_items = items.withColumns(
        {
            "record_date": _by_feed(
                lambda feed: feed.read_date(fields[feed.date_field])
            ),
            "item_index": coalesce(row_number - 1, "line_index", lit(WHOLE_FILE)),
        }
    )
    return indexed_items.withColumn("reason", reason)


def with_lineage(records: DataFrame) -> DataFrame:
    """Add the raw record, its checksum, and ``parse_warnings`` listing measures with invalid numeric values."""
    fields = col("fields")

    def find_invalid_measures(feed: Feed) -> Column:
        def is_invalid(name: Column) -> Column:
            is_non_numeric = (
                array_contains("non_numbers", name) & fields[name].isNotNull()
            )
            if feed.text_measures:
                return is_non_numeric & price_number(fields[name]).isNull()
            return is_non_numeric

        return _filter_names(sorted(feed.measures), is_invalid)

    return records.withColumns(
        {
            "parse_warnings": _by_feed(find_invalid_measures),
            "raw_vars": col("item_text"),
            "row_checksum": content_hash("item_text"),
        }
    )


def _by_feed(build_expr: Callable[[Feed], Column]) -> Column:
    """Build an expression per feed with ``build_expr`` and select the one matching each row's feed."""
    cases = (
        when(col("feed") == name, build_expr(feed)) for name, feed in JSON_FEEDS.items()
    )
    return coalesce(*cases)


def _filter_names(
    names: Iterable[str], condition: Callable[[Column], Column]
) -> Column:
    return F.filter(collection_literal(list(names), "array<string>"), condition)
