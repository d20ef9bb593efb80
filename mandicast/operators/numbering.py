"""Global row numbering without shuffling all rows into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import get, row_number, spark_partition_id

from mandicast.functions.text import collection_literal
from mandicast.session import checkpointed


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add ``output_column`` with a global, 1-based row number in ``order_by`` order.

    Each range partition is numbered independently, then offset by the row count of the preceding partitions.
    """
    partitioned = checkpointed(
        df.repartitionByRange(*order_by).withColumn("range", spark_partition_id())
    )
    row_counts = dict(partitioned.groupBy("range").count().collect())
    offsets = [
        0,
        *accumulate(
            row_counts.get(index, 0) for index in range(max(row_counts, default=0))
        ),
    ]
    offset = get(collection_literal(offsets, "array<bigint>"), "range")
    local_row_number = row_number().over(Window.partitionBy("range").orderBy(*order_by))
    return partitioned.withColumn(output_column, offset + local_row_number).drop(
        "range"
    )
