"""Store a tokenized corpus as a directory of token files (see ``dac``) with random access to any token.

Tasks write ``files/*.dac``, range-partitioned by ``doc_id``. The ``manifest`` Parquet table lists each file with
the global offset of its first token. It is written last and references only files from successful task
attempts, so orphaned files from lost executors are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from mandicast.llm.arrays import sizes_to_offsets, find_run_offsets, iter_text_blocks
from mandicast.llm.dac import TokenFile, serialize_token_file
from mandicast.llm.frames import deduplicate_by_id, with_running_total
from mandicast.llm.tokens import (
    ENCODE_BLOCK_BYTES,
    get_cached_encoder,
    pack_token_ids,
    broadcast_tokenizer,
)
from mandicast.session import checkpointed
from mandicast.sources.filesystem import get_arrow_filesystem, path_exists, qualify_path

# Each task buffers one file in memory and flushes it once it reaches this many tokens.
FILE_TOKENS = 2**22

_MANIFEST_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_tokens long, n_bytes long"
)


def write_token_store(
    docs: DataFrame,
    store_dir: str,
    tokenizer_file: str,
    end_id: int,
    file_tokens: int = FILE_TOKENS,
) -> DataFrame:
    """Tokenize and write the texts in ``doc_id`` order, appending ``end_id`` to each, and return the manifest.

    ``store_dir`` must not contain a completed store. Null or empty text is encoded as just ``end_id``, documents are
    never split across files, and empty input yields an empty store. IDs are resolved by ``deduplicate_by_id``, and
    other columns are ignored.
    """
    spark = docs.sparkSession
    if path_exists(spark, f"{store_dir}/manifest"):
        raise FileExistsError(f"{store_dir} already holds a token store")
    tokenizer = broadcast_tokenizer(spark, tokenizer_file)
    root = qualify_path(spark, store_dir)
    write_partition = partial(
        _write_files,
        root=root,
        tokenizer=tokenizer,
        end_id=end_id,
        file_tokens=file_tokens,
    )
    texts = (
        deduplicate_by_id(docs)
        .select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    files = checkpointed(texts.mapInArrow(write_partition, _MANIFEST_SCHEMA))
    with_running_total(files, ["first_doc_id"], col("n_tokens"), "start").write.parquet(
        f"{store_dir}/manifest"
    )
    return read_manifest(spark, store_dir)


def read_manifest(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the manifest: one row per file with its document ID range, size and ``start`` offset."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        f"{store_dir}/manifest"
    )


def read_documents(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset and token ``ids``, packed as little-endian uint32."""
    files = read_manifest(spark, store_dir).select("file", "start")
    files = files.repartition(max(1, files.count()))
    read_partition = partial(_read_files, root=qualify_path(spark, store_dir))
    return files.mapInArrow(read_partition, "doc_id long, start long, ids binary")


def read_tokens(positions: DataFrame, store_dir: str) -> DataFrame:
    """Look up the ``token_id`` at each corpus ``position``. Null and out-of-range positions are dropped."""
    spark = positions.sparkSession
    end = col("start") + col("n_tokens")
    range_bins = expr(
        f"explode(sequence(start DIV {FILE_TOKENS}, (start + n_tokens) DIV {FILE_TOKENS}))"
    )
    requests_df = positions.selectExpr(
        "CAST(position AS long)", f"position DIV {FILE_TOKENS} AS zone"
    )
    matched_df = requests_df.join(
        read_manifest(spark, store_dir).withColumn("zone", range_bins), "zone"
    )
    matched_df = matched_df.filter(
        col("position").between(col("start"), end - 1)
    ).select("file", "start", "position")
    look_up = partial(_look_up_tokens, root=qualify_path(spark, store_dir))
    return matched_df.sortWithinPartitions("position").mapInArrow(
        look_up, "position long, token_id long"
    )


def _write_files(
    batches: Iterator[pa.RecordBatch],
    root: str,
    tokenizer: Broadcast,
    end_id: int,
    file_tokens: int,
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for docs in (
        batch[block]
        for batch in batches
        for block in iter_text_blocks(batch["text"], ENCODE_BLOCK_BYTES)
    ):
        token_ids, bounds = get_cached_encoder(tokenizer).encode(docs["text"], end_id)
        buffer.append((token_ids, docs["doc_id"].to_numpy(), np.diff(bounds)))
        if sum(len(token_ids) for token_ids, _, _ in buffer) >= file_tokens:
            yield _write_file(root, *map(np.concatenate, zip(*buffer)))
            buffer = []
    if buffer:
        yield _write_file(root, *map(np.concatenate, zip(*buffer)))


def _write_file(
    root: str, token_ids: np.ndarray, doc_ids: np.ndarray, lengths: np.ndarray
) -> pa.RecordBatch:
    fs, base_path = get_arrow_filesystem(root)
    relative_path = f"files/{doc_ids[0]}-{uuid.uuid4().hex}.dac"
    content = serialize_token_file(token_ids, doc_ids, sizes_to_offsets(lengths))
    fs.create_dir(f"{base_path}/files")
    with fs.open_output_stream(f"{base_path}/{relative_path}") as sink:
        sink.write(content)
    doc_id_range = {"first_doc_id": doc_ids[:1], "last_doc_id": doc_ids[-1:]}
    return pa.record_batch(
        {
            "file": [relative_path],
            **doc_id_range,
            "n_tokens": [len(token_ids)],
            "n_bytes": [len(content)],
        }
    )


def _read_files(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    fs, base_path = get_arrow_filesystem(root)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with fs.open_input_file(f"{base_path}/{entry['file']}") as source:
            token_file = TokenFile(source)
            bounds = token_file.array("doc_bounds")
            starts, token_ids = entry["start"] + bounds[:-1], pack_token_ids(
                token_file.tokens(), bounds
            )
            yield pa.record_batch(
                {
                    "doc_id": token_file.array("doc_ids"),
                    "start": starts,
                    "ids": token_ids,
                }
            )


def _look_up_tokens(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    fs, base_path = get_arrow_filesystem(root)
    for batch in batches:
        for requests in (
            batch[start:end]
            for start, end in pairwise(find_run_offsets(batch["start"].to_numpy()))
        ):
            with fs.open_input_file(
                f"{base_path}/{requests['file'][0].as_py()}"
            ) as source:
                token_file, offsets = (
                    TokenFile(source),
                    requests["position"].to_numpy() - requests["start"].to_numpy(),
                )
                yield pa.record_batch(
                    {
                        "position": requests["position"],
                        "token_id": [*map(token_file.token, offsets.tolist())],
                    }
                )
