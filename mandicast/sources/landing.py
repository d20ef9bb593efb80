"""Expose the landing volume as a DataFrame of ``file_path``, ``modified_at`` and ``size_bytes``.

``contents`` reads the files that these rows refer to. Paths are relative to the volume, e.g.
``/landing/prices/c01/2025/Aug/2025-08-07.jsonl``, so a file's identity does not depend on the mount point.
"""

from __future__ import annotations

import gzip
import json
import sys
import uuid
from collections.abc import Iterable, Iterator, Sequence
from datetime import date
from functools import partial
from itertools import groupby
from operator import itemgetter
from posixpath import dirname
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length

from mandicast.functions.paths import has_suffix
from mandicast.session import checkpointed
from mandicast.sources.filesystem import (
    make_folder,
    get_arrow_filesystem,
    path_exists,
    qualify_path,
)
from mandicast.sources.tables import LANDED_FILES, read_stream, read_table, table_path
from mandicast.sources.volume import LandingVolume

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PERIOD_COLUMNS = ("first_day", "last_day")
# Spark rejects concurrent registration of the same data source from multiple threads.
_REGISTERING = Lock()
_SESSIONS_WITH_SOURCE = WeakSet()


def read_landing(
    spark: SparkSession,
    data_dir: str,
    folder: str = "/",
    suffixes: tuple[str, ...] = (),
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """List the files under ``folder``, optionally filtered by file name ``suffixes``.

    ``data_dir`` either contains the ``landed_files`` snapshot table or is the volume itself. When scanning the volume,
    month folders entirely before ``start`` or after ``end`` are pruned.
    """
    if path_exists(spark, table_path(data_dir, LANDED_FILES)):
        return _filter_by_path(
            _with_sizes(read_table(spark, data_dir, LANDED_FILES)), folder, suffixes
        )
    files = scan_volume(spark, data_dir)
    files = files.filter(col("last_day") >= start) if start else files
    files = files.filter(col("first_day") <= end) if end else files
    return checkpointed(_filter_by_path(files, folder, suffixes).drop(*_PERIOD_COLUMNS))


def scan_volume(spark: SparkSession, volume: str) -> DataFrame:
    """List the volume's files with the ``landing_volume`` data source, which prunes folders by filter pushdown."""
    options = _source_options(spark, volume)
    return spark.read.load(format=LandingVolume.name(), **options).withColumn(
        "volume", lit(options["root"])
    )


def stream_volume(
    spark: SparkSession, volume: str, folder: str, journal: str
) -> DataFrame:
    """Stream new and modified files under ``folder``. Each query needs its own ``journal`` folder."""
    options = {
        **_source_options(spark, volume),
        "folder": folder,
        "journal": qualify_path(spark, journal),
    }
    files = spark.readStream.load(format=LandingVolume.name(), **options)
    return files.drop(*_PERIOD_COLUMNS).withColumn("volume", lit(options["root"]))


def stream_snapshots(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream landed files that are delivered to ``input_dir`` as rows in Parquet files."""
    return _with_sizes(read_stream(spark, input_dir, LANDED_FILES, files_per_batch))


def write_landing_files(
    records: DataFrame,
    volume: str,
    sort_by: Sequence[str],
    append_by: str | None = None,
) -> None:
    """Write each JSON ``record`` to its ``file_path`` in the volume, ordered by ``sort_by``.

    Spark's writers generate their own file names, but landing file names must encode the date or location.
    ``.jsonl.gz`` files are written as gzipped JSON Lines and all others as a JSON array. Each file is written to a
    temporary path and moved into place once complete, so retried or lost tasks are safe.

    If ``append_by`` names a field, an existing JSON Lines file keeps its records, and new records are appended only
    if their value for that field is not already in the file.
    """
    spark = records.sparkSession
    make_folder(spark, volume)
    lines = (
        records.repartition("file_path")
        .sortWithinPartitions("file_path", *sort_by)
        .select("file_path", "record")
    )
    write_partition = partial(
        _write_files, root=qualify_path(spark, volume).rstrip("/"), append_by=append_by
    )
    lines.mapInArrow(write_partition, "files bigint").write.format("noop").mode(
        "append"
    ).save()


def _with_sizes(snapshot: DataFrame) -> DataFrame:
    size = octet_length("file_bytes").cast("bigint").alias("size_bytes")
    return snapshot.select("file_path", "modified_at", size, "file_bytes")


def _filter_by_path(
    files: DataFrame, folder: str, suffixes: tuple[str, ...]
) -> DataFrame:
    files = files.filter(col("file_path").startswith(folder))
    return files.filter(has_suffix("file_path", suffixes)) if suffixes else files


def _source_options(spark: SparkSession, volume: str) -> dict[str, object]:
    if not path_exists(spark, volume):
        raise FileNotFoundError(f"no landing volume at {volume}")
    spark.conf.set("spark.sql.python.filterPushdown.enabled", True)
    # Spark resolves Python data sources through the calling thread's active session.
    getattr(spark._jvm, "org.apache.spark.sql.SparkSession").setActiveSession(
        spark._jsparkSession
    )
    with _REGISTERING:
        if spark not in _SESSIONS_WITH_SOURCE:
            spark.dataSource.register(LandingVolume)
            _SESSIONS_WITH_SOURCE.add(spark)
    return {
        "root": qualify_path(spark, volume).rstrip("/"),
        "tasks": spark.sparkContext.defaultParallelism,
    }


def _write_files(
    batches: Iterator[pa.RecordBatch], root: str, append_by: str | None
) -> Iterator[pa.RecordBatch]:
    (fs, base), count = get_arrow_filesystem(root), 0
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for count, (path, file_rows) in enumerate(groupby(rows, itemgetter(0)), 1):
        folder = dirname(base + path)
        is_jsonl = path.endswith(".jsonl.gz")
        records = map(itemgetter(1), file_rows)
        if append_by and fs.get_file_info(base + path).is_file:
            records = _merge_with_existing(fs, base + path, records, append_by)
        temp_path = f"{folder}/{uuid.uuid4().hex}.unfinished"
        fs.create_dir(folder)
        with fs.open_output_stream(
            temp_path, "gzip" if is_jsonl else None, buffer_size=2**16
        ) as sink:
            for index, record in enumerate(records):
                sink.write(
                    (
                        f"{record}\n"
                        if is_jsonl
                        else f"{',' if index else '['}\n{record}"
                    ).encode()
                )
            sink.write(b"" if is_jsonl else b"\n]\n")
        fs.move(temp_path, base + path)
    yield pa.record_batch({"files": [count]})


def _merge_with_existing(
    fs: FileSystem, path: str, records: Iterable[str], key_field: str
) -> Iterator[str]:
    existing_keys = set()
    with fs.open_input_stream(path, None) as source, gzip.open(
        source, "rt", encoding="utf-8"
    ) as lines:
        for line in lines:
            existing_keys.add(json.loads(line).get(key_field))
            yield line.removesuffix("\n")
    yield from (
        record
        for record in records
        if json.loads(record)[key_field] not in existing_keys
    )
