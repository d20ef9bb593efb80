"""Stream and decompress landed files, count their rows, and split them at line boundaries into size-bounded parts.

Validation applies to the whole file, so a file is fully scanned before any part is emitted. Multi-part files are
then read a second time. Only a single line or record has to fit in memory.

Uncompressed line-delimited files on a volume are seekable, so large ones are split into byte ranges read in parallel.
The first pass counts lines and records, prefix sums give each split its offsets, and the second pass reads the text.
"""

from __future__ import annotations

import gzip
import io
import lzma
import re
import sys
import zipfile
import zlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from functools import partial
from itertools import chain, pairwise
from typing import Literal

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    first,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from mandicast.session import measured
from mandicast.sources import contents
from mandicast.sources.contents import Opener, blocks, map_contents
from mandicast.sources.json_decoding import Document, first_object, is_json

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# File name prefix and suffix of the report inside a daily futures archive.
REPORT_PREFIX, REPORT_SUFFIX = "BhavCopy", ".csv"

# Position of a part within its file. CSV parts after the first carry a copy of the header.
PART_SCHEMA = "part_no int, is_last_part boolean, lines_before int, records_before int, header_line string"
PART_COLUMN_NAMES = tuple(column.split()[0] for column in PART_SCHEMA.split(","))

# Payload modes: omit the text, return it as stored, or convert JSON documents to one record per line.
TextMode = Literal["none", "stored", "lines"]

_METADATA_SCHEMA = "problem string, member_name string, payload_bytes bigint, row_count int, first_object map<string,string>"
_PAYLOAD_SCHEMA = f"{_METADATA_SCHEMA}, {PART_SCHEMA}, payload string"
_CORRUPT_FILE_ERRORS = (
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
    lzma.LZMAError,
    zipfile.BadZipFile,
    zlib.error,
)
_NON_EMPTY_LINE = re.compile(rb"(?m)^(?!\r?$)")

PartsReader = Callable[[], Iterable[str]]


def read_payloads(
    files: DataFrame,
    skipped: Column | bool = False,
    include_first_object: Column | bool = False,
    text: TextMode = "lines",
    envelopes: Sequence[str] = (),
) -> DataFrame:
    """Return one row per file part. Each file's ``data_format`` must be ``json``, ``jsonl`` or ``csv``.

    Every part carries the file's ``payload_bytes`` and ``row_count``. A file that is ``skipped`` or has a ``problem``
    yields one part with a null ``payload``. ``first_object`` is populated where ``include_first_object`` is true.
    ``.gz`` files are decompressed. For ``.zip`` archives, the report is read and its name stored in ``member_name``.
    """
    flagged_df = files.withColumns(
        {"skipped": lit(skipped), "described": lit(include_first_object)}
    )
    read_parts = partial(
        _read_file_parts,
        text=text,
        envelopes=tuple(envelopes),
        part_size=contents.BLOCK_BYTES,
    )
    if "volume" not in files.columns:
        # Skipped files can be arbitrarily large, so avoid sending their bytes to Python workers.
        file_bytes = when(col("skipped"), None).otherwise(col("file_bytes"))
        return map_contents(
            flagged_df.withColumn("file_bytes", file_bytes), read_parts, _PAYLOAD_SCHEMA
        ).drop("skipped", "described")
    is_splittable = (col("data_format") != "json") & ~col("file_path").rlike(
        r"\.(gz|(?i:zip))\z"
    )
    should_split = (
        is_splittable & ~col("skipped") & (col("size_bytes") > contents.BLOCK_BYTES)
    )
    flagged_df, metrics = measured(flagged_df, split=count_if(should_split))
    parts_df = map_contents(
        flagged_df.filter(~should_split), read_parts, _PAYLOAD_SCHEMA
    )
    if metrics["split"]:
        parts_df = parts_df.unionByName(
            _read_in_splits(flagged_df.filter(should_split), text).select(
                *parts_df.columns
            )
        )
    return parts_df.drop("skipped", "described")


def _read_in_splits(files: DataFrame, text: TextMode) -> DataFrame:
    """Read files in byte-range splits. A split owns the lines starting in its range and yields no part if none do."""
    file_size = col("size_bytes")
    split_start = col("split_start")
    splits_df = files.withColumn(
        "split_start",
        explode(sequence(lit(0), file_size - 1, lit(contents.BLOCK_BYTES))),
    )
    splits_df = splits_df.withColumn(
        "split_end", least(split_start + contents.BLOCK_BYTES, file_size)
    )
    count_split = partial(_count_split, with_records=text != "none")
    counts_df = map_contents(
        splits_df,
        count_split,
        f"{_METADATA_SCHEMA}, lines int, records int, header_line string",
    )

    ordered_window = Window.partitionBy("file_path").orderBy(split_start)
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    file_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    parts_df = counts_df.withColumns(
        {
            "problem": F.max("problem").over(file_window),
            "payload_bytes": F.sum("payload_bytes").over(file_window),
            "row_count": F.sum("row_count").over(file_window).cast("int"),
            "first_object": first("first_object", ignorenulls=True).over(file_window),
            "header_line": first("header_line").over(preceding_window),
            "part_no": row_number().over(ordered_window) - 1,
            "is_last_part": lead(split_start).over(ordered_window).isNull(),
            "lines_before": coalesce(
                F.sum("lines").over(preceding_window), lit(0)
            ).cast("int"),
            "records_before": coalesce(
                F.sum("records").over(preceding_window), lit(0)
            ).cast("int"),
        }
    )
    is_valid = col("problem").isNull()
    has_text = is_valid & lit(text != "none")
    parts_df = parts_df.filter(has_text | (col("part_no") == 0)).withColumns(
        {
            "is_last_part": col("is_last_part") | ~has_text,
            "first_object": when(is_valid, col("first_object")),
        }
    )
    if text == "none":
        return parts_df.withColumn("payload", lit(None).cast("string"))
    return map_contents(parts_df, _read_split_text, "payload string")


def _read_split_bytes(split: dict, open_file: Opener) -> bytes:
    """Read a split's lines, ignoring bytes appended after the file was listed so both passes see the same data."""
    with open_file() as stream:
        if split["split_start"]:
            stream.seek(split["split_start"] - 1)
            stream.readline(split["split_end"] - split["split_start"] + 1)
        block = stream.read(split["split_end"] - stream.tell())
        at_line_boundary = not block or block.endswith(b"\n")
        return (
            block
            if at_line_boundary
            else block + stream.readline(split["size_bytes"] - stream.tell())
        )


def _count_split(split: dict, open_file: Opener, with_records: bool) -> Iterator[dict]:
    if not (block := _read_split_bytes(split, open_file)):
        return
    is_csv = split["data_format"] == "csv"
    is_first = not split["split_start"]
    row_count = _count_rows(block, is_csv, is_first)
    metadata = {
        "payload_bytes": len(block),
        "row_count": row_count,
        "lines": block.count(b"\n"),
        "records": row_count,
    }
    try:
        lines = block.decode().split("\n")
    except UnicodeDecodeError:
        yield metadata | {"problem": "invalid_utf8"}
        return
    if with_records and not is_csv:
        metadata["records"] = sum(map(is_json, lines))
    if is_csv and is_first:
        metadata["header_line"] = lines[0]
    yield metadata | {
        "first_object": first_object(lines) if split["described"] else None
    }


def _read_split_text(split: dict, open_file: Opener) -> Iterator[dict]:
    yield {
        "payload": (
            None if split["problem"] else _read_split_bytes(split, open_file).decode()
        )
    }


def _read_file_parts(
    file: dict, open_file: Opener, text: TextMode, envelopes: tuple, part_size: int
) -> Iterator[dict]:
    metadata, read_parts, read_line_parts = {"problem": "too_large"}, tuple, tuple
    if not file["skipped"] and file["data_format"] == "json":
        metadata, read_line_parts = _inspect_document(open_file, envelopes, part_size)
        # Pass whole documents as UTF-8 bytes. Decoding would add up to four times their size in memory.
        read_parts = (
            read_line_parts if text == "lines" else lambda: [open_file().read()]
        )
    elif not file["skipped"]:
        metadata, read_line_parts = _inspect_lines(file, open_file)
        read_parts = read_line_parts
    if "problem" in metadata:
        read_parts = read_line_parts = tuple
    if file["described"]:
        metadata["first_object"] = first_object(
            line for part in read_line_parts() for line in io.StringIO(part, "\n")
        )
    yield from (
        metadata | part
        for part in _add_part_offsets(
            () if text == "none" else read_parts(), file["data_format"] == "csv"
        )
    )


def _add_part_offsets(parts: Iterable[str], is_csv: bool) -> Iterator[dict]:
    """Yield each part with its offsets so that its lines and records can be numbered independently."""
    parts = iter(parts)
    offsets = {"lines_before": 0, "records_before": 0}
    for part_no, (part, next_part) in enumerate(
        pairwise(chain([next(parts, None)], parts, [None]))
    ):
        yield {
            **offsets,
            "part_no": part_no,
            "is_last_part": next_part is None,
            "payload": part,
        }
        if next_part is None:
            return
        offsets["lines_before"] += part.count("\n")
        if is_csv:
            offsets["records_before"] += _count_data_lines(
                part.encode(), has_header=not part_no
            )
            offsets.setdefault("header_line", part.partition("\n")[0])
        else:
            offsets["records_before"] += sum(map(is_json, part.split("\n")))


def _count_data_lines(block: bytes, has_header: bool) -> int:
    return len(
        _NON_EMPTY_LINE.findall(block.partition(b"\n")[2] if has_header else block)
    )


def _count_rows(block: bytes, is_csv: bool, is_first: bool) -> int:
    return (
        _count_data_lines(block, has_header=is_first)
        if is_csv
        else block.count(b"\n") + (not block.endswith(b"\n"))
    )


def _inspect_lines(file: dict, open_file: Opener) -> tuple[dict, PartsReader]:
    metadata, payload_bytes, row_count, block_index, text = {}, 0, 0, 0, ""
    line_blocks = _read_line_blocks(file["file_path"], open_file(), metadata)
    try:
        for block_index, block in enumerate(line_blocks):
            payload_bytes += len(block)
            row_count += _count_rows(
                block, file["data_format"] == "csv", is_first=not block_index
            )
            try:
                text = block.decode()
            except UnicodeDecodeError:
                metadata["problem"] = "invalid_utf8"
    except _CORRUPT_FILE_ERRORS:
        return {"problem": "unreadable_archive"}, tuple

    def read_parts() -> Iterable[str]:
        return (
            map(bytes.decode, _read_line_blocks(file["file_path"], open_file(), {}))
            if block_index
            else [text]
        )

    return (
        metadata | {"payload_bytes": payload_bytes, "row_count": row_count},
        read_parts,
    )


def _read_line_blocks(
    path: str, raw_stream: io.IOBase, metadata: dict
) -> Iterator[bytes]:
    """Yield decompressed blocks of complete lines. For archives, record the member name in ``metadata``."""
    with ExitStack() as stack:
        stream = stack.enter_context(raw_stream)
        if path.endswith(".gz"):
            stream = gzip.GzipFile(fileobj=raw_stream)
        elif path.lower().endswith(".zip"):
            archive = stack.enter_context(zipfile.ZipFile(raw_stream))
            members = (
                member
                for member in archive.infolist()
                if member.filename.startswith(REPORT_PREFIX)
            )
            if not (
                report := next(
                    (
                        candidate
                        for candidate in members
                        if candidate.filename.endswith(REPORT_SUFFIX)
                    ),
                    None,
                )
            ):
                metadata["problem"] = "no_report"
                return
            stream, metadata["member_name"] = archive.open(report), report.filename
        yield from (block + stream.readline() for block in blocks(stream))


def _inspect_document(
    open_file: Opener, envelopes: tuple, part_size: int
) -> tuple[dict, PartsReader]:
    def open_text() -> io.TextIOWrapper:
        return io.TextIOWrapper(open_file(), "utf-8", newline="")

    try:
        with open_text() as stream:
            deque(blocks(stream), maxlen=0)
            payload_bytes = stream.buffer.tell()
    except UnicodeDecodeError:
        return {"problem": "invalid_utf8"}, tuple
    document = Document(open_text, envelopes, part_size)
    return {
        "payload_bytes": payload_bytes,
        "row_count": document.array_length,
    }, lambda: _joined(document.records(), part_size)


def _joined(records: Iterable[str], part_size: int) -> Iterator[str]:
    buffer = io.StringIO()
    for record in records:
        if buffer.tell() >= part_size:
            yield buffer.getvalue()
            buffer = io.StringIO()
        buffer.write(f"{record}\n")
    yield buffer.getvalue()
