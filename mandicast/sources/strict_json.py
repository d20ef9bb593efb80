"""Strict parsing of JSON Lines into records.

Spark's built-in JSON functions accept trailing text, keep duplicate keys, reformat numbers and can't distinguish
``"12"`` from ``12``. Quarantine rules depend on all of these details, so each line is decoded once with Python's
decoder, one file part at a time, and each record is returned as a map of strings.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from io import StringIO, TextIOWrapper

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from mandicast.session import limit_arrow_batch_bytes
from mandicast.sources import contents
from mandicast.sources.contents import open_value
from mandicast.sources.json_decoding import (
    Document,
    Number,
    remove_line_breaks,
    record_fields,
)

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FIELDS_TYPE = pa.map_(pa.string(), pa.string())
_ITEM_TYPE = pa.struct(
    {
        "line_index": pa.int32(),
        "record_no": pa.int32(),
        "item_text": pa.string(),
        "fields": _FIELDS_TYPE,
        "non_numbers": pa.list_(pa.string()),
    }
)
_PART_INPUT_COLUMNS = ("payload", "is_last_part", "lines_before", "records_before")
# Flag column for parts whose payload is a single JSON document rather than JSON Lines.
IS_DOCUMENT = "is_document"

# Decoded items use far more memory than their source text, so flush a batch when it reaches either limit.
_BATCH_CHARACTERS, _BATCH_ITEMS = 2**19, 2048


def parse_json_items(parts: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
    """Parse the parts returned by ``read_payloads`` into one row per item, preserving ``passthrough_columns``.

    * A record has a 1-based ``record_no`` within its file and its ``item_text``. An object also has its ``fields``
      as strings, and ``non_numbers`` lists the fields that aren't JSON numbers.
    * A non-empty line that isn't valid JSON has only its 0-based ``line_index`` and its ``item_text``.
    * A file with no records yields one item with all of these columns null.

    Parts flagged with ``IS_DOCUMENT`` are split into lines here. A separate step would start a second Python worker
    per task, doubling each executor's Python memory usage.
    """
    output_schema = StructType(
        [*parts.select(*passthrough_columns).schema, *from_arrow_type(_ITEM_TYPE)]
    )
    flag_columns = [IS_DOCUMENT] if IS_DOCUMENT in parts.columns else []
    decode = partial(_decode_parts, block_size=contents.BLOCK_BYTES)
    return limit_arrow_batch_bytes(
        parts.select(*passthrough_columns, *_PART_INPUT_COLUMNS, *flag_columns)
    ).mapInArrow(decode, output_schema)


def extract_envelope_objects(document: Column, envelope_key: str) -> Column:
    """Extract the fields of each element in the array under ``envelope_key``, or null if there is no such array.

    Non-object elements become null, preserving array positions.
    """

    @arrow_udf("array<map<string,string>>")
    def parse_envelopes(documents: pa.Array) -> pa.Array:
        parsed = (
            _parse_envelope(text.as_py() or "", envelope_key) for text in documents
        )
        return pa.concat_arrays(
            [pa.array([elements], pa.list_(_FIELDS_TYPE)) for elements in parsed]
        )

    # If deterministic, Spark copies the UDF into filters on its result, and each task decodes twice in two Python workers.
    return parse_envelopes.asNondeterministic()(document)


def _parse_envelope(text: str, envelope_key: str) -> list | None:
    document = Document(partial(StringIO, text), (envelope_key,), len(text) + 1)
    return (
        [record_fields(record)[1] for record in document.records()]
        if document.is_envelope
        else None
    )


def _decode_parts(
    batches: Iterator[pa.RecordBatch], block_size: int = contents.BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        flag_columns = [IS_DOCUMENT] if IS_DOCUMENT in batch.schema.names else []
        passthrough_batch = batch.drop_columns([*_PART_INPUT_COLUMNS, *flag_columns])
        row_indices = []
        items = []
        char_count = 0
        for row_index, (payload, *part_metadata) in enumerate(
            zip(*batch.select(_PART_INPUT_COLUMNS).columns)
        ):
            is_document = flag_columns and batch[IS_DOCUMENT][row_index].as_py()
            lines = (
                _iter_document_records(payload, block_size)
                if is_document
                else (payload.as_py() or "").split("\n")
            )
            for item in _parse_items(
                lines, *(value.as_py() for value in part_metadata)
            ):
                row_indices.append(row_index)
                items.append(item)
                char_count += len(item[2] or "")
                if char_count >= _BATCH_CHARACTERS or len(items) >= _BATCH_ITEMS:
                    yield _append_item_columns(
                        passthrough_batch.take(row_indices), items
                    )
                    row_indices, items, char_count = [], [], 0
        if items:
            yield _append_item_columns(passthrough_batch.take(row_indices), items)


def _append_item_columns(batch: pa.RecordBatch, items: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(
        [*batch.columns, *pa.array(items, _ITEM_TYPE).flatten()],
        [*batch.schema.names, *_ITEM_TYPE.names],
    )


def _iter_document_records(payload: pa.StringScalar, block_size: int) -> Iterator[str]:
    def open_text() -> TextIOWrapper:
        return TextIOWrapper(open_value(payload), "utf-8", newline="")

    return Document(open_text, (), block_size).records()


def _parse_items(
    lines: Iterable[str], is_last_part: bool, lines_before: int, records_before: int
) -> Iterator[tuple]:
    record_no = records_before
    for line_index, line in enumerate(lines, lines_before):
        is_record, fields = record_fields(line)
        if is_record:
            record_no += 1
            non_numeric_fields = [
                name
                for name, value in (fields or {}).items()
                if type(value) is not Number
            ]
            yield line_index, record_no, remove_line_breaks(
                line
            ), fields, non_numeric_fields
        elif line:
            yield line_index, None, line, None, None
    if is_last_part and not record_no:
        yield None, None, None, None, None
