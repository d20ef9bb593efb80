"""Tables stored as partitioned directories, read and written with Spark's built-in file sources.

Files can't be updated in place, so writes are designed to be idempotent: they append missing rows or
overwrite whole partitions. Each table assumes a single writer at a time.

Partitions of large tables are subdivided into *buckets* by a hash of the location, so a correction reads and rewrites
only part of a day or month. A table's bucket count is fixed until it is copied to a new *generation*: a directory
whose tables atomically replace their originals once it is marked complete.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from functools import cached_property
from posixpath import basename, dirname, join
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    last_day,
    lit,
    substring_index,
)
from pyspark.sql.types import StructType

from mandicast.functions.hashing import stable_id
from mandicast.functions.text import collection_literal
from mandicast.session import checkpointed, observed, get_shared_folder
from mandicast.sources.changes import ChangeFeed
from mandicast.sources.filesystem import (
    list_existing_paths,
    make_folder,
    glob_paths,
    path_exists,
    compute_paths_checksum,
    write_text,
)

# Partitions are identified by their path relative to the table, e.g. "feature_version=v1/year_month=2025-08".
# A parent path such as "feature_version=v1" selects all partitions under it.
Partitions = Collection[str]
WHOLE_TABLE = ("",)

RepartitionStrategy = Literal["by_size", "evenly", "as_they_are", "whole"]

# Bucket count for new tables. The default is derived from the shuffle partition count, which also scales with the data.
BUCKETS_SETTING = "spark.mandicast.buckets"
SHUFFLE_PARTITIONS_PER_BUCKET = 256

_BUCKET, _BUCKETS_MARK = "bucket", "_buckets-"
_GENERATIONS = "generations"
_COMPLETE_MARK = "_COMPLETE"
_ORIGINALS = "_originals"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and storage layout."""

    name: str
    purpose: str
    columns: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()
    # SQL expressions that identify a row in the change feed. If empty, the table has no change feed.
    change_key: tuple[str, ...] = ()
    # Repartition strategy for writes. "by_size" rebalances so small partitions get few files and large
    # ones get many tasks. "evenly" suits many tiny partitions, where file creation dominates the cost.
    # "as_they_are" avoids a shuffle when every task already has enough rows for each partition.
    # "whole" assigns each partition to one task, and skips the shuffle if the data is already partitioned that way.
    dealing: RepartitionStrategy = "by_size"
    # Sort order within files, which enables row group skipping. Defaults to the key.
    sort_by: tuple[str, ...] = ()
    # Default SQL expressions for columns missing from the input.
    defaults: Mapping[str, str] = field(default_factory=dict)
    # Surrogate key column, a stable hash of the key. Hashes don't compress, so it is computed after the write shuffle.
    id_column: str | None = None
    # Returns additional columns derived only from the key, which can also be computed after the shuffle.
    derived: Callable[[], dict[str, Column]] | None = None
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)


class Table:
    """A file-backed table."""

    def __init__(
        self, spark: SparkSession, path: str, spec: TableSpec, feed_folder: str
    ) -> None:
        self.spark = spark
        self.path = path
        self.spec = spec
        self._feed_folder = feed_folder

    @cached_property
    def buckets(self) -> int:
        """The number of buckets per partition. With a single bucket, no bucket directories are created."""
        if not self.spec.bucket_by:
            return 1
        if self.exists():
            markers = glob_paths(self.spark, f"{self.path}/{_BUCKETS_MARK}*")
            return (
                int(basename(markers[0]).removeprefix(_BUCKETS_MARK)) if markers else 1
            )
        default_buckets = -(
            -int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            // SHUFFLE_PARTITIONS_PER_BUCKET
        )
        return int(self.spark.conf.get(BUCKETS_SETTING, str(default_buckets)))

    @property
    def levels(self) -> tuple[str, ...]:
        """The physical partition columns in directory order, including the bucket column if there is one."""
        return (
            (*self.spec.partition_by, _BUCKET)
            if self.buckets > 1
            else self.spec.partition_by
        )

    @cached_property
    def changes(self) -> ChangeFeed:
        """The table's change feed."""
        empty_df = no_rows(self.spark, self.spec.schema).selectExpr(
            *self.spec.change_key
        )
        return ChangeFeed(self.spark, self._feed_folder, empty_df)

    def dealt(self, strategy: RepartitionStrategy) -> Table:
        """Return the same table with a different repartition strategy for writes."""
        table = Table(
            self.spark,
            self.path,
            replace(self.spec, dealing=strategy),
            self._feed_folder,
        )
        table.buckets = self.buckets
        return table

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        return path_exists(self.spark, self.path)

    def create(self) -> None:
        """Create the table if it does not exist."""
        make_folder(
            self.spark,
            (
                f"{self.path}/{_BUCKETS_MARK}{self.buckets}"
                if self.buckets > 1
                else self.path
            ),
        )

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the current rows, listing only ``partitions`` if given. A missing table reads as empty."""
        schema = self.spec.schema
        if not (
            existing_paths := list_existing_paths(
                self.spark, self.path, WHOLE_TABLE if partitions is None else partitions
            )
        ):
            return no_rows(self.spark, schema)
        reader = self.spark.read.format(self.spec.file_format).schema(schema)
        return reader.load(
            existing_paths, basePath=self.path, **self.spec.options
        ).selectExpr(*schema.names)

    def conform(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema, filling missing columns with their default or null."""
        return self._columns(df, self.spec.schema.names)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partitions that the rows of ``df`` belong to."""
        layout_columns = (
            *self.spec.partition_by,
            *(self.spec.bucket_by if self.buckets > 1 else ()),
        )
        return _collect_distinct_values(
            self._columns(df, layout_columns), self.partition_name()
        )

    def partitions_between(
        self, intervals_df: DataFrame, parent_partition: str = ""
    ) -> list[str]:
        """List day or month partitions under ``parent_partition`` overlapping a ``first_day`` to ``last_day`` interval.

        If the intervals include the table's bucketing columns, only the matching buckets are returned.
        """
        period_column = self.spec.partition_by[-1]
        existing_partitions = [
            join(parent_partition, basename(path))
            for path in glob_paths(
                self.spark, f"{self.path}/{parent_partition}/{period_column}=*"
            )
        ]

        def overlaps_interval(partition: Column) -> Column:
            start = substring_index(partition, "=", -1).try_cast("date")
            end = (
                start
                if self.spec.schema[period_column].dataType.typeName() == "date"
                else last_day(start)
            )
            return (start <= col("last_day")) & (end >= col("first_day"))

        can_prune_buckets = self.buckets > 1 and set(self.spec.bucket_by) <= set(
            intervals_df.columns
        )
        bucket = (
            _folder(_BUCKET, self._bucket())
            if can_prune_buckets
            else lit(None).cast("string")
        )
        ranges_df = intervals_df.select(
            "first_day", "last_day", bucket.alias(_BUCKET)
        ).distinct()
        periods_df = ranges_df.withColumn(
            "period",
            explode(
                F.filter(
                    collection_literal(existing_partitions, "array<string>"),
                    overlaps_interval,
                )
            ),
        )
        return (
            _collect_distinct_values(periods_df, concat_ws("/", "period", _BUCKET))
            if existing_partitions
            else []
        )

    def partition_name(self, **values: Column) -> Column:
        """Build a row's leaf partition path from the table's columns, with ``values`` as overrides."""
        values = {_BUCKET: self._bucket(), **values} if self.buckets > 1 else values
        return concat_ws(
            "/", *(_folder(name, values.get(name, col(name))) for name in self.levels)
        )

    def rows_within(self, df: DataFrame, partitions: Partitions) -> DataFrame:
        """Filter ``df`` to rows in the given leaf partitions."""
        return self.conform(df).filter(self.partition_name().isin(list(partitions)))

    def append(self, df: DataFrame, changed: DataFrame | None = None) -> None:
        """Append ``df`` to the table. See ``replace`` for ``changed``."""
        self._announce(changed)
        self._write(df, "append")

    def append_new(self, df: DataFrame, partitions: Partitions | None = None) -> None:
        """Append rows whose key is not already in the table. Pass their ``partitions`` if known."""
        if self.exists():
            if partitions is None and self.spec.partition_by:
                partitions = self.partitions_of(df)
            df = df.join(self.read(partitions), list(self.spec.key), "left_anti")
        self.append(df, changed=df)

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows by key. A key must not move between partitions."""
        if self.exists():
            df = checkpointed(self.conform(df))
            existing_df = self.read(self.partitions_of(df))
            df = df.unionByName(existing_df.join(df, list(self.spec.key), "left_anti"))
        self.replace_partitions(df)

    def replace_partitions(
        self, df: DataFrame, changed: DataFrame | None = None
    ) -> None:
        """Dynamically overwrite the partitions present in ``df``. Spark commits them once all are written."""
        self._announce(changed)
        self._write(df, "overwrite")

    def replace(
        self,
        df: DataFrame,
        partitions: Partitions = WHOLE_TABLE,
        changed: DataFrame | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table by default, with ``df``.

        ``changed`` must cover all inserted, deleted and updated rows. If omitted, change feed consumers fully refresh.
        """
        old_files = self._files(partitions) if self.levels and self.exists() else set()
        self.replace_partitions(df, changed)
        # A partition that still has its old files received no rows, so overwrite it with an empty DataFrame.
        for partition_dir in set(
            map(dirname, old_files and old_files & self._files(partitions))
        ):
            empty_df = no_rows(self.spark, self.spec.schema).drop(
                *self.spec.partition_by
            )
            empty_df.write.format(self.spec.file_format).mode("overwrite").save(
                partition_dir
            )

    def fingerprint(self, partition: str = "", *inputs: object) -> str:
        """Return a fingerprint that changes when the partition is written to or ``inputs`` change."""
        return make_fingerprint(self._content_name(partition), inputs)

    def copy_to(self, generation_path: str, num_buckets: int) -> Table:
        """Copy the table to a generation with ``num_buckets`` buckets, preserving its change feed and fingerprints."""
        target = Table(
            self.spark,
            f"{generation_path}/{self.spec.name}",
            self.spec,
            self._feed_folder,
        )
        target.buckets = num_buckets if self.spec.bucket_by else 1
        target.create()
        target._write(self.read(), "append")
        parent_columns = self.spec.partition_by[:-1]
        snapshots = (
            glob_paths(self.spark, f"{self.path}/{parent_columns[0]}=*")
            if parent_columns
            else ()
        )
        for partition in (*WHOLE_TABLE, *map(basename, snapshots)):
            make_folder(
                self.spark,
                f"{target.path}/{_ORIGINALS}/{target._files_name(partition)}/{self._content_name(partition)}",
            )
        return target

    def _content_name(self, partition: str) -> str:
        """Return the fingerprint of a partition's files, or of the originals if they are a copy."""
        files_fingerprint = self._files_name(partition)
        return next(
            map(
                basename,
                glob_paths(
                    self.spark, f"{self.path}/{_ORIGINALS}/{files_fingerprint}/*"
                ),
            ),
            files_fingerprint,
        )

    def _files_name(self, partition: str) -> str:
        return make_fingerprint(
            compute_paths_checksum(
                self.spark, f"{self.path}/{self._file_pattern(partition)}"
            ),
            partition,
        )

    def _files(self, partitions: Partitions) -> set[str]:
        patterns = ",".join(map(self._file_pattern, partitions))
        return (
            set(glob_paths(self.spark, f"{self.path}/{{{patterns}}}"))
            if patterns
            else set()
        )

    def _file_pattern(self, partition: str) -> str:
        return join(
            partition, *["*=*"] * (len(self.levels) - partition.count("=")), "part-*"
        )

    def _bucket(self) -> Column:
        """Compute the bucket ID. Null strings are treated as empty, matching the keys derived from them."""
        column_types = {
            name: self.spec.schema[name].dataType.typeName()
            for name in self.spec.bucket_by
        }
        hash_inputs = (
            f"coalesce({name}, '')" if data_type == "string" else name
            for name, data_type in column_types.items()
        )
        return expr(f"int(pmod(xxhash64({', '.join(hash_inputs)}), {self.buckets}))")

    def _announce(self, changed: DataFrame | None) -> None:
        if self.spec.change_key:
            is_incremental = changed is not None and self.exists()
            self.changes.add(
                changed.selectExpr(*self.spec.change_key) if is_incremental else None
            )

    def _columns(self, df: DataFrame, names: Sequence[str]) -> DataFrame:
        input_columns, select_exprs = set(df.columns), []
        for name in names:
            column = self.spec.schema[name]
            source_expr = (
                name if name in input_columns else self.spec.defaults.get(name)
            )
            if (
                source_expr is None
                and not column.nullable
                and name != self.spec.id_column
            ):
                raise ValueError(f"{self.spec.name} needs the column {name}")
            select_exprs.append(
                f"CAST({source_expr or 'NULL'} AS {column.dataType.simpleString()}) AS {name}"
            )
        return df.selectExpr(*select_exprs)

    def _write(self, df: DataFrame, mode: str) -> None:
        spec = self.spec
        partition_columns = self.levels
        df = self.conform(df)
        if self.buckets > 1:
            self.create()
            df = df.withColumn(_BUCKET, self._bucket())
        if spec.dealing == "evenly":
            df = df.repartition(
                self.spark.sparkContext.defaultParallelism, *partition_columns
            )
        elif spec.dealing == "whole":
            df = df.repartition(*spec.partition_by)
        elif spec.dealing == "by_size" and partition_columns:
            df = df.hint("rebalance", *partition_columns)
        if sort_columns := dict.fromkeys(
            (*partition_columns, *(spec.sort_by or spec.key))
        ):
            df = df.sortWithinPartitions(*sort_columns)
        if spec.id_column:
            df = df.withColumn(spec.id_column, stable_id(*spec.key))
        if spec.derived:
            df = df.withColumns(spec.derived())
        writer = df.write.format(spec.file_format).partitionBy(*partition_columns)
        if spec.file_format == "parquet":
            writer = writer.option("compression", "zstd")
        writer.options(**spec.options, partitionOverwriteMode="dynamic").mode(
            mode
        ).save(self.path)


class Warehouse:
    """The root directory for a set of tables and their artifacts: exports, reports, manifests and models.

    Artifacts are never overwritten. Each write creates a new version (an *edition*) in a timestamped directory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(
            root or f"{get_shared_folder(spark)}/mandicast-{uuid.uuid4().hex}"
        ).rstrip("/")

    def path(self, *segments: str) -> str:
        """Build a path under the warehouse root."""
        return "/".join((self.root, *map(folder_name, segments)))

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec`` in this warehouse, whether or not it exists yet."""
        matched_paths = glob_paths(
            self.spark, f"{self.path(_GENERATIONS)}/*/{{{_COMPLETE_MARK},{spec.name}}}"
        )
        complete_generations = (
            dirname(path) for path in matched_paths if basename(path) == _COMPLETE_MARK
        )
        latest_generation = max(
            (
                basename(generation)
                for generation in complete_generations
                if f"{generation}/{spec.name}" in matched_paths
            ),
            default=None,
        )
        path = (
            self.path(_GENERATIONS, latest_generation, spec.name)
            if latest_generation
            else self.path(spec.name)
        )
        return Table(self.spark, path, spec, self.path("changes", spec.name))

    @contextmanager
    def new_generation(self) -> Iterator[str]:
        """Yield a directory for table copies, which replace their originals if the block exits without an error."""
        generation_path = self.new_edition(_GENERATIONS)
        yield generation_path
        make_folder(self.spark, f"{generation_path}/{_COMPLETE_MARK}")

    def new_edition(self, *segments: str) -> str:
        """Return a new timestamped version path under ``segments``."""
        return self.path(*segments, f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}")

    def latest_edition(
        self, *segments: str, success_marker: str = "_SUCCESS"
    ) -> str | None:
        """Return the path of the latest version under ``segments`` that contains ``success_marker``, or None."""
        markers = glob_paths(self.spark, f"{self.path(*segments)}/*/{success_marker}")
        return markers[-1].removesuffix(f"/{success_marker}") if markers else None

    def export(self, name: str, df: DataFrame) -> DataFrame:
        """Export ``df`` as JSON Lines for use outside Spark, and return the written data."""
        return write_json_lines(df, self.new_edition("exports", name))

    def report(self, name: str, df: DataFrame) -> None:
        """Write a job's rejected rows or metrics as JSON Lines."""
        write_json_lines(df, self.new_edition("reports", name))

    def write_manifest_files(
        self, run_id: str, stage: str, files: DataFrame, **totals: Column
    ) -> dict:
        """Write each file's outcome to the stage manifest, and return the ``totals`` observed during the write."""
        path = self.new_edition("manifests", run_id, stage, "files")
        return observed(
            files, lambda df: df.write.json(path, ignoreNullFields=False), **totals
        )[1]

    def finish_stage(self, run_id: str, stage: str, totals: Iterable[Mapping]) -> str:
        """Mark a stage as finished by writing its manifest totals as JSON Lines, and return their directory."""
        run_metadata = {
            "run_id": run_id,
            "stage": stage,
            "finished_at": datetime.now(UTC).isoformat(),
        }
        path = self.new_edition("manifests", run_id, stage, "totals")
        write_text(
            self.spark,
            f"{path}/part-0.json",
            "".join(f"{json.dumps({**record, **run_metadata})}\n" for record in totals),
        )
        write_text(self.spark, f"{path}/_SUCCESS", "")
        return path

    def run_number(self, run_id: str, series: str) -> int:
        """Return a run's 1-based sequence number in a series, e.g. a feed's ingest runs. A new ID gets the next one."""
        series_dir = self.path("runs", series)
        run_ids = [
            basename(path).partition("_")[2]
            for path in glob_paths(self.spark, f"{series_dir}/*")
        ]
        if run_id not in run_ids:
            run_ids.append(folder_name(run_id))
            make_folder(self.spark, f"{series_dir}/{len(run_ids):09}_{run_id}")
        return run_ids.index(run_id) + 1

    def last_totals(self, stage: str) -> str | None:
        """Return the totals directory of the last run that finished ``stage``, or None."""
        markers = glob_paths(
            self.spark,
            f"{self.path('manifests')}/*/{folder_name(stage)}/totals/*/_SUCCESS",
        )
        return max(map(dirname, markers), key=basename, default=None)

    def has_finished(self, stage: str) -> bool:
        """Return whether any run has finished ``stage``."""
        return self.last_totals(stage) is not None

    def is_finished(self, run_id: str, stage: str) -> bool:
        """Return whether the given run has finished ``stage``."""
        return self.latest_edition("manifests", run_id, stage, "totals") is not None


def folder_name(name: str) -> str:
    """Validate and return a directory name. Run IDs and versions are used as path segments."""
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name, re.ASCII):
        raise ValueError(f"{name!r} is not a plain folder name")
    return name


def make_fingerprint(*inputs: object) -> str:
    """Return a deterministic hash of ``inputs`` that is safe to use as a directory name."""
    return hashlib.sha256(repr(inputs).encode()).hexdigest()


def new_run_id() -> str:
    """Generate a run ID for callers that don't supply one."""
    return f"run-{uuid.uuid4().hex[:12]}"


def no_rows(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame. ``limit(0)`` lets the optimizer detect that it is empty and eliminate joins."""
    return spark.createDataFrame([], schema).limit(0)


def write_json_lines(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as JSON Lines to a new directory, preserving null fields, and read it back."""
    df.write.json(path, ignoreNullFields=False)
    return read_json_lines(df.sparkSession, path, df.schema)


def read_json_lines(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    skip_unreadable: bool = False,
) -> DataFrame:
    """Read uncompressed or gzipped JSON Lines of any size. Blank lines are skipped.

    A malformed line or corrupt archive fails the read unless ``skip_unreadable`` is set.
    """
    reader = spark.read.schema(schema).option("ignoreCorruptFiles", skip_unreadable)
    mode = "DROPMALFORMED" if skip_unreadable else "FAILFAST"
    return reader.json(path, mode=mode, recursiveFileLookup=True)


def _folder(name: str, value: Column) -> Column:
    return concat(lit(f"{name}="), coalesce(value.cast("string"), lit(_NULL_PARTITION)))


def _collect_distinct_values(df: DataFrame, name: Column) -> list[str]:
    return sorted(value for (value,) in df.select(name).distinct().collect())
