"""Compact small files and rebucket stored tables as they grow.

Each load adds a file to every log partition it touches, and a correction rewrites a whole bucket, so loads slow down
as files accumulate and buckets grow. Compaction copies the affected tables to a new generation, verifies each copy
against its original, and only then swaps them all in atomically. Nothing is overwritten or deleted: in-flight readers
of the old files can finish, and the old files remain active if compaction is interrupted.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, regexp_replace

from mandicast.functions.hashing import rows_digest
from mandicast.plans.parsing import FEED_TABLES
from mandicast.session import run_concurrently
from mandicast.sources import layers
from mandicast.sources.publishing import republish_tables
from mandicast.sources.storage import Table, Warehouse

# Each bucket of a day or month partition should be about the right size for one task.
BUCKET_BYTES = 256 * 2**20
# Opening a file costs about as much as reading this many bytes.
SMALL_FILE_BYTES = 4 * 2**20

# Tables in a group must share a bucket count. Corrections rewrite the last table, so its size determines the count.
_TABLE_GROUPS = (
    *FEED_TABLES.values(),
    (layers.PRICE_REPORT_LOG, layers.PRICE_HISTORY),
    (layers.WEATHER_READING_LOG, layers.CURRENT_WEATHER),
    (layers.LABEL_REPORT_LOG,),
    (layers.BRONZE_FILE_OBSERVATIONS,),
    (layers.BRONZE_TOMBSTONES,),
    (layers.BRONZE_APPLIED_TOMBSTONES,),
    (layers.BRONZE_FILE_STATUS,),
    (layers.BRONZE_QUARANTINE,),
    (layers.BRONZE_FUTURES_ROWS,),
    *((spec,) for spec in layers.LAYERS["silver"]),
    (layers.GOLD_FEATURES,),
)
_REPORT_SCHEMA = """table_name string, action string, rows_copied bigint, buckets_before int, buckets_after int,
    files_before bigint, files_after bigint"""


class Layout(NamedTuple):
    """A table's physical layout. ``spare_files`` counts the small files beyond the first in each directory."""

    buckets: int
    files: int = 0
    spare_files: int = 0
    largest_period_bytes: int = 0

    @property
    def is_fragmented(self) -> bool:
        """Whether compaction would at least halve the file count."""
        return 0 < self.files <= 2 * self.spare_files

    def buckets_needed(self, bucket_bytes: int) -> int:
        """Return the bucket count, doubled until the largest day or month fits. Doubling keeps rebucketing rare."""
        buckets = self.buckets
        while buckets * bucket_bytes < self.largest_period_bytes:
            buckets *= 2
        return buckets


def measure_layout(table: Table) -> Layout:
    """Compute a table's layout from its file sizes, without opening any files."""
    if not table.exists():
        return Layout(table.buckets)
    files = table.spark.read.format("binaryFile").load(
        table.path, recursiveFileLookup=True, pathGlobFilter="part-*"
    )
    excess_small_files = greatest(
        count_if(col("length") < SMALL_FILE_BYTES) - 1, lit(0)
    )
    directory_stats = files.groupBy(
        regexp_replace("path", "/[^/]*$", "").alias("folder")
    ).agg(
        count("*").alias("files"),
        excess_small_files.alias("spare"),
        F.sum("length").alias("bytes"),
    )
    period_stats = directory_stats.groupBy(
        regexp_replace("folder", r"/bucket=\d+$", "")
    ).agg(*(F.sum(name).alias(name) for name in ("files", "spare", "bytes")))
    totals = period_stats.agg(F.sum("files"), F.sum("spare"), F.max("bytes")).first()
    return Layout(table.buckets, *(total or 0 for total in totals))


def compact_layer_tables(
    spark: SparkSession,
    run_dir: str,
    buckets: int | None = None,
    bucket_bytes: int = BUCKET_BYTES,
    database: str | None = None,
) -> DataFrame:
    """Merge small files and split oversized buckets for the tables in an output directory, preserving all rows.

    Each stored table is reported as ``rebucketed``, ``merged`` or ``kept``. Unless ``buckets`` is set, the bucket count
    is chosen to keep the mean bucket size within ``bucket_bytes``. Incremental silver and gold updates resume where
    they left off. Catalog tables are repointed to the new files, in ``database`` or the directory's default database.
    Loads must not run during compaction.
    """
    if bucket_bytes < 1 or (buckets is not None and buckets < 1):
        raise ValueError("buckets and bucket_bytes must be positive")
    warehouse = Warehouse(spark, run_dir)
    groups = [[warehouse.table(spec) for spec in specs] for specs in _TABLE_GROUPS]
    groups = [group for group in groups if any(table.exists() for table in group)]
    layouts = _measure_layouts(spark, [table for group in groups for table in group])
    rewrite_plan = {}
    for group in groups:
        target_buckets = (
            (buckets or layouts[group[-1]].buckets_needed(bucket_bytes))
            if group[-1].spec.bucket_by
            else 1
        )
        needs_rebucketing = any(
            layouts[table].buckets != target_buckets for table in group
        )
        rewrite_plan |= {
            table: target_buckets
            for table in group
            if needs_rebucketing or layouts[table].is_fragmented
        }

    results = _rewrite_and_swap_tables(warehouse, rewrite_plan) if rewrite_plan else {}
    republish_tables(
        warehouse, [warehouse.table(table.spec) for table in layouts], database
    )

    def build_report_row(table: Table) -> tuple:
        before = layouts[table]
        rows_copied, after = results.get(table, (0, before))
        action = (
            "kept"
            if table not in results
            else "merged" if after.buckets == before.buckets else "rebucketed"
        )
        return (
            table.spec.name,
            action,
            rows_copied,
            before.buckets,
            after.buckets,
            before.files,
            after.files,
        )

    return spark.createDataFrame(list(map(build_report_row, layouts)), _REPORT_SCHEMA)


def _measure_layouts(
    spark: SparkSession, tables: Sequence[Table]
) -> dict[Table, Layout]:
    return dict(
        zip(
            tables,
            run_concurrently(
                spark, *(partial(measure_layout, table) for table in tables)
            ),
        )
    )


def _rewrite_and_swap_tables(
    warehouse: Warehouse, rewrite_plan: dict[Table, int]
) -> dict[Table, tuple[int, Layout]]:
    """Copy each table with its target bucket count, swap the copies in, and return their row counts and layouts."""
    fingerprints = [table.fingerprint() for table in rewrite_plan]
    with warehouse.new_generation() as generation:
        results = run_concurrently(
            warehouse.spark,
            *(
                partial(_copy_and_verify, generation, *item)
                for item in rewrite_plan.items()
            ),
        )
        if fingerprints != [table.fingerprint() for table in rewrite_plan]:
            raise RuntimeError(
                "a table was written to during compaction; the old files stay in force"
            )
    return dict(zip(rewrite_plan, results))


def _copy_and_verify(generation: str, table: Table, buckets: int) -> tuple[int, Layout]:
    table_copy = table.copy_to(generation, buckets)
    if (
        copy_stats := _compute_count_and_checksum(table_copy)
    ) != _compute_count_and_checksum(table):
        raise RuntimeError(
            f"the copy of {table.spec.name} differs from it; the old files stay in force"
        )
    return copy_stats.row_count, measure_layout(table_copy)


def _compute_count_and_checksum(table: Table) -> Row:
    return (
        table.read()
        .agg(count("*").alias("row_count"), rows_digest(table.spec.schema.names))
        .first()
    )


JOBS = (compact_layer_tables,)
