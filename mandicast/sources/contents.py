"""Stream landed files on executors in blocks, so files of any size can be read.

Snapshot rows store the content inline as ``file_bytes``. Listing rows only reference a ``volume``, and the file
is opened on demand. A row with ``split_start`` and ``split_end`` represents only that byte range.
"""

from __future__ import annotations

import hashlib
import io
import sys
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import partial
from typing import IO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mandicast.functions import hashing
from mandicast.session import limit_arrow_batch_bytes, measured, repartition_if_small
from mandicast.sources.filesystem import get_arrow_filesystem

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 8 * 2**20
TASK_BYTES = 128 * 2**20
# Opening a file costs about as much as reading this many bytes.
_OPEN_COST_BYTES = 2**16
# Rows use far more memory as Python objects, so flush the output batch at either of these limits.
_BATCH_BYTES, _BATCH_ROWS = 2**19, 256

Opener = Callable[[], IO[bytes]]


class StorageError(Exception):
    """An I/O failure on the volume. Unlike a corrupt file, this must fail the task so that Spark retries it."""


def map_contents(
    files: DataFrame, read: Callable[[dict, Opener], Iterator[dict]], columns: str
) -> DataFrame:
    """Call ``read`` with each file's row and opener, and emit one row per yielded dict of ``columns``.

    All input columns except ``file_bytes`` are passed through. Output batches are bounded by row count and size.
    """
    added_schema = StructType.fromDDL(columns)
    passthrough_schema = files.drop("file_bytes").schema
    read_partition = partial(
        _read_files, read=read, added=to_arrow_schema(added_schema)
    )
    return limit_arrow_batch_bytes(_repartition_by_file_size(files)).mapInArrow(
        read_partition, StructType([*passthrough_schema, *added_schema])
    )


def with_digests(files: DataFrame, algorithm: str = "sha256") -> DataFrame:
    """Add ``file_id`` (hash of path and content) and ``content_hash`` (hash of content only).

    Files deleted since they were listed are skipped.
    """
    digest_columns = {
        "file_id": hashing.file_id("file_path", "file_bytes", algorithm),
        "content_hash": hashing.content_hash("file_bytes", algorithm),
    }
    if "volume" not in files.columns:
        return files.withColumns(digest_columns)
    return map_contents(
        files,
        partial(_compute_digests, algorithm=algorithm),
        "file_id string, content_hash string",
    )


def read_content_blocks(files: DataFrame) -> DataFrame:
    """Read each file into rows of ``content`` numbered by ``block_no``. An empty file yields one row."""
    return map_contents(files, _read_numbered_blocks, "block_no int, content binary")


def blocks(stream: IO) -> Iterator:
    """Yield the remainder of a binary or text stream in blocks."""
    while block := stream.read(BLOCK_BYTES):
        yield block


def open_value(value: pa.BinaryScalar) -> IO[bytes]:
    """Open a zero-copy stream over an Arrow binary or string scalar. Null is treated as empty."""
    return io.BufferedReader(pa.BufferReader(value.as_buffer() or b""))


def _repartition_by_file_size(files: DataFrame) -> DataFrame:
    """Repartition a listing by the size of the files it references, since Spark only sees the size of the rows."""
    if "volume" not in files.columns:
        return repartition_if_small(files)
    is_split = "split_start" in files.columns
    start, end = (
        (col("split_start"), col("split_end"))
        if is_split
        else (lit(0), col("size_bytes"))
    )
    files, metrics = measured(files, size=F.sum(end - start + _OPEN_COST_BYTES))
    num_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism,
        (metrics["size"] or 0) // TASK_BYTES,
    )
    return files.repartition(num_partitions, "file_path", start)


class _VolumeFile(io.RawIOBase):
    """A seekable volume file that raises ``StorageError`` on read failures to distinguish them from corruption."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        self.seek, self.tell = source.seek, source.tell

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        try:
            return self._source.readinto(buffer)
        except OSError as error:
            raise StorageError(error) from error


def _make_opener(file: dict, content: pa.Scalar | None, fs_cache: dict) -> Opener:
    if content is not None:
        return partial(open_value, content)
    if file["volume"] not in fs_cache:
        fs_cache[file["volume"]] = get_arrow_filesystem(file["volume"])
    file_system, base_path = fs_cache[file["volume"]]
    return lambda: io.BufferedReader(
        _VolumeFile(file_system.open_input_file(base_path + file["file_path"])), 2**20
    )


def _read_files(
    batches: Iterator[pa.RecordBatch], read: Callable, added: pa.Schema
) -> Iterator[pa.RecordBatch]:
    fs_cache = {}
    for batch in batches:
        is_inline = "file_bytes" in batch.schema.names
        passthrough = batch.drop_columns(["file_bytes"] if is_inline else [])
        row_indices = []
        results = []
        buffered_bytes = 0
        for row_index, file in enumerate(_iter_dicts(passthrough)):
            for result in read(
                file,
                _make_opener(
                    file,
                    batch["file_bytes"][row_index] if is_inline else None,
                    fs_cache,
                ),
            ):
                row_indices.append(row_index)
                results.append(result)
                buffered_bytes += sum(
                    len(value)
                    for value in result.values()
                    if isinstance(value, str | bytes)
                )
                if buffered_bytes >= _BATCH_BYTES or len(row_indices) >= _BATCH_ROWS:
                    yield _append_result_columns(
                        passthrough.take(row_indices), results, added
                    )
                    row_indices, results, buffered_bytes = [], [], 0
        if row_indices:
            yield _append_result_columns(passthrough.take(row_indices), results, added)


def _iter_dicts(batch: pa.RecordBatch) -> Iterator[dict]:
    for start in range(0, len(batch), _BATCH_ROWS):
        yield from batch.slice(start, _BATCH_ROWS).to_pylist()


def _append_result_columns(
    passthrough: pa.RecordBatch, results: list[dict], added: pa.Schema
) -> pa.RecordBatch:
    # Text may arrive as UTF-8 bytes. Casting validates it in place; building a string column would decode it in Python.
    binary_schema = pa.schema(
        field.with_type(pa.binary()) if field.type == pa.string() else field
        for field in added
    )
    columns = pa.RecordBatch.from_pylist(results, binary_schema).cast(added).columns
    return pa.record_batch(
        [*passthrough.columns, *columns], [*passthrough.schema.names, *added.names]
    )


def _compute_digests(file: dict, open_file: Opener, algorithm: str) -> Iterator[dict]:
    id_hasher = hashlib.new(algorithm, file["file_path"].encode() + b"\0")
    content_hasher = hashlib.new(algorithm)
    with suppress(FileNotFoundError), open_file() as stream:
        for block in blocks(stream):
            id_hasher.update(block)
            content_hasher.update(block)
        yield {
            "file_id": id_hasher.hexdigest(),
            "content_hash": content_hasher.hexdigest(),
        }


def _read_numbered_blocks(_file: dict, open_file: Opener) -> Iterator[dict]:
    with open_file() as stream:
        yield {"block_no": 0, "content": stream.read(BLOCK_BYTES)}
        yield from (
            {"block_no": block_no, "content": block}
            for block_no, block in enumerate(blocks(stream), 1)
        )
