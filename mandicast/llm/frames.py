"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    from_json,
    lit,
    max_by,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from mandicast.llm.arrays import BLOCK_BYTES, iter_text_blocks
from mandicast.session import checkpointed, get_shared_folder
from mandicast.sources.filesystem import path_exists

_SIZE_MULTIPLIERS = (4096, 64, 1)


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """Return the columns of ``df`` whose lowercased name is not in ``names``."""
    return [
        col(f"`{name.replace('`', '``')}`")
        for name in df.columns
        if name.lower() not in names
    ]


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep one row per id, choosing the greatest ``content_col`` value.

    If ids are already unique, this only scans the id column and does not shuffle the content.
    """
    df = df.where(col(key).isNotNull()).withColumn(key, col(key).cast("long"))
    if df.groupBy(key).count().where("count > 1").isEmpty():
        return df
    max_row = max_by(F.struct(*columns_except(df)), F.struct(content_col))
    return df.groupBy(key).agg(max_row.alias("row")).select("row.*")


def make_text_udf(
    batch_fn: Callable[..., Sequence], schema_ddl: str, block_bytes: int = BLOCK_BYTES
) -> Callable[..., Column]:
    """Wrap an array function as a struct-valued Arrow UDF whose first argument is a text column.

    ``batch_fn`` is called on one size-bounded block of texts at a time and returns one array per field.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def apply_in_blocks(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for block in iter_text_blocks(columns[0], block_bytes):
            values = batch_fn(*(column[block] for column in columns))
            arrays = [
                pa.array(value, field.type)
                for value, field in zip(values, arrow_type, strict=True)
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=list(arrow_type)))
        return pa.concat_arrays(chunks)

    # Mark the UDF nondeterministic so that filtering on one field doesn't make Spark evaluate it twice.
    return arrow_udf(apply_in_blocks, schema).asNondeterministic()


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing existing columns with the same names."""
    field_names = df.select(struct).schema[0].dataType.names
    packed_df = df.select(
        F.struct(*columns_except(df, *field_names)).alias("given"),
        struct.alias("added"),
    )
    return packed_df.select("given.*", "added.*")


def with_joined_struct_fields(
    docs: DataFrame, features: DataFrame, struct: Column
) -> DataFrame:
    """Like ``with_struct_fields``, for a ``struct`` computed from ``text`` and ``features``, joined on ``doc_id``.

    Text is shuffled separately from the other columns, so a plan that joins it twice shuffles it only once.
    """
    joined_df = docs.select("doc_id", "text").join(
        features.hint("shuffle_hash"), "doc_id", "left"
    )
    field_names = joined_df.select(struct).schema[0].dataType.names
    if not (other_cols := columns_except(docs, "doc_id", "text", *field_names)):
        return joined_df.select("doc_id", "text", struct.alias("added")).select(
            "doc_id", "text", "added.*"
        )
    passthrough_df = docs.select("doc_id", F.struct(*other_cols).alias("given")).hint(
        "shuffle_hash"
    )
    packed_df = joined_df.join(passthrough_df, "doc_id", "left").select(
        "doc_id", "text", "given", struct.alias("added")
    )
    return packed_df.select("doc_id", "text", "given.*", "added.*")


def transform_preserving_columns(
    docs: DataFrame, transform_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Filter rows or rewrite ``text`` with ``transform_fn``, nesting the other columns to avoid name collisions."""
    packed_df = docs.select(
        "doc_id", "text", F.struct(*columns_except(docs, "text")).alias("riding")
    )
    return (
        transform_fn(packed_df).select("text", "riding.*").select(*columns_except(docs))
    )


def get_task_count(num_rows: int, rows_per_task: int) -> int:
    """Return the number of tasks needed to process ``num_rows`` at about ``rows_per_task`` each."""
    return max(1, -(-num_rows // rows_per_task))


def lookup(values: Sequence[int], index: Column) -> Column:
    """Return the element at the zero-based ``index`` of a small list of integers."""
    return from_json(lit(str(list(values))), "array<bigint>")[index]


def with_running_total(
    df: DataFrame, order_by: Sequence[str], amount: Column, output_col: str
) -> DataFrame:
    """Add the running total of ``amount`` in ``order_by`` order, excluding the current row.

    Rows are range-partitioned and summed per partition; only one total per partition is collected to the driver.
    """
    partitioned_df = checkpointed(
        df.repartitionByRange(*order_by).withColumn("range_no", spark_partition_id())
    )
    totals = dict(partitioned_df.groupBy("range_no").agg(F.sum(amount)).collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    window = (
        Window.partitionBy("range_no")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = (
        lookup(list(offsets), col("range_no")) + F.sum(amount).over(window) - amount
    )
    return partitioned_df.withColumn(output_col, running_total).drop("range_no")


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group with a 1-based ``rank``. ``order_by`` must not produce ties.

    Spark only pushes a rank limit below the shuffle for small ``n``. Rows are therefore ranked in salted buckets
    first, so a task receives only a small fraction of a group or the top rows of some of its buckets.
    """
    for num_buckets in _SIZE_MULTIPLIERS:
        salt = pmod(xxhash64(*columns_except(df, "rank")), lit(num_buckets))
        rank = row_number().over(Window.partitionBy(group_col, salt).orderBy(*order_by))
        df = df.withColumn("rank", rank).where(col("rank") <= n)
    return df


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize_parquet(
    spark: SparkSession,
    path: str,
    build_df: Callable[[], DataFrame],
    resume: bool = False,
) -> DataFrame:
    """Write the result of ``build_df`` as Parquet to the new directory ``path`` and read it back.

    With ``resume``, completed output is reused without recomputation. Incomplete output is neither read nor
    deleted: the next attempt writes to ``path`` suffixed with the attempt number.
    """
    if not resume and path_exists(spark, path):
        raise FileExistsError(
            f"{path} exists already; resume that run or name a new folder"
        )
    attempt_path, attempt = path, 1
    while path_exists(spark, attempt_path):
        if path_exists(spark, f"{attempt_path}/_SUCCESS"):
            return spark.read.parquet(attempt_path)
        attempt += 1
        attempt_path = f"{path}-{attempt}"
    build_df().write.parquet(attempt_path)
    return spark.read.parquet(attempt_path)


@contextmanager
def scratch_tables(
    spark: SparkSession,
) -> Iterator[Callable[[str, DataFrame], DataFrame]]:
    """Yield a function that writes a DataFrame to a named scratch table in the shared folder and reads it back.

    Unlike checkpoints, these tables are compressed and support column pruning. Their temporary directory
    is deleted when the context exits, so results must not depend on them afterwards.
    """
    scratch_dir = new_shared_path(spark, "scratch")

    def materialize(name: str, df: DataFrame) -> DataFrame:
        df.write.option("parquet.block.size", 2**25).parquet(
            f"{scratch_dir}/{name}", mode="overwrite"
        )
        return spark.read.schema(df.schema).parquet(f"{scratch_dir}/{name}")

    try:
        yield materialize
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
