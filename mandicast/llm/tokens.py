"""Tokenize text with the ``tokenizers`` library, encoding each distinct word only once.

Byte-level BPE never merges across word boundaries. Texts are therefore split into words with array operations, the
library encodes only the words missing from the worker's cache, and the token ids are gathered. Texts are encoded
whole if they contain a special token or if the tokenizer isn't known to split on word boundaries.
"""

from __future__ import annotations

import json
import os
import re
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from mandicast.llm.arrays import sizes_to_offsets, from_utf8_buffer, to_utf8_buffer

# Every text block rehashes the cached words, so blocks are larger here than elsewhere to amortize that cost.
ENCODE_BLOCK_BYTES = 2**22
_CACHE_BYTES = 2**26

# The pre-tokenizer pattern of CLIP-style vocabularies.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# A word boundary lies between two bytes whose flags share a bit: 1 for whitespace after definite non-whitespace, and
# 2 for punctuation after a letter. No whitespace ends in a byte >= 0xB0, or is two bytes with a lead byte >= 0xC3.
_WORD_END_FLAGS = bytes(
    3 * bytes([byte]).isalpha() | (32 < byte < 127 or byte >= 0xB0)
    for byte in range(256)
)
_WORD_START_FLAGS = bytes(
    (byte in b" \n") | 2 * (byte in b".,;:!?#$%&*") for byte in range(256)
)

# A word of Latin letters is a single pre-token, so it can go straight to the library's BPE model.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(definition)
        self.special_tokens = [token["content"] for token in parts["added_tokens"]]
        self.by_word = _splits_on_word_boundaries(parts) and not any(
            map(_PLAIN_WORD.fullmatch, self.special_tokens)
        )
        self.spelling = (
            [self._spelled(chr(code_point)) for code_point in range(256)]
            if self.by_word
            else None
        )
        self._forget()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids, with ``end_id`` after each text, and per-text offsets. Nulls are treated as empty."""
        data, bounds = to_utf8_buffer(texts)
        split_offsets = self._cuts(data, bounds)
        words = from_utf8_buffer(data, split_offsets).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        id_offsets = ids.offsets.to_numpy()[np.searchsorted(split_offsets, bounds)]
        return np.insert(
            ids.values.to_numpy(), id_offsets[1:], end_id
        ), id_offsets + np.arange(len(bounds))

    def _cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        content = data.tobytes()
        if self.by_word:
            end_flags, start_flags = (
                np.frombuffer(content.translate(table), np.uint8)
                for table in (_WORD_END_FLAGS, _WORD_START_FLAGS)
            )
            is_boundary[1:-1] = end_flags[:-1] & start_flags[1:]
            is_boundary[2:-1] |= (
                (data[:-2] >= 0xC3) & (data[:-2] < 0xE0) & (start_flags[2:] == 1)
            )
            lowercased = content.lower()
            for token in (token.encode().lower() for token in self.special_tokens):
                match_pos = lowercased.find(token)
                while match_pos >= 0:
                    end_idx = np.searchsorted(bounds, match_pos, "right")
                    is_boundary[bounds[end_idx - 1] : bounds[end_idx]] = False
                    match_pos = lowercased.find(token, bounds[end_idx])
        is_boundary[bounds] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self.words.nbytes + self.ids.nbytes > _CACHE_BYTES:
            self._forget()
        word_idx = pc.index_in(self.words, value_set=words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)
        misses = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self.words) + np.arange(len(misses))
        self.words = pa.concat_arrays([self.words, misses])
        self.ids = pa.concat_arrays(
            [
                self.ids,
                *(
                    self._ask(misses[start : start + 1024])
                    for start in range(0, len(misses), 1024)
                ),
            ]
        )
        return self.ids.take(cache_idx)

    def _ask(self, words: pa.Array) -> pa.Array:
        bpe_tokenize = self.tokenizer.model.tokenize
        ids = [
            (
                [token.id for token in bpe_tokenize(word.translate(self.spelling))]
                if self.by_word and _PLAIN_WORD.fullmatch(word)
                else self.tokenizer.encode(word, add_special_tokens=False).ids
            )
            for word in words.to_numpy(zero_copy_only=False)
        ]
        return pa.LargeListArray.from_arrays(
            sizes_to_offsets([*map(len, ids)]), np.fromiter(chain(*ids), np.uint32)
        )

    def _spelled(self, character: str) -> str:
        """Normalize and pre-tokenize a character into the form the BPE model expects."""
        if self.tokenizer.normalizer is not None:
            character = self.tokenizer.normalizer.normalize_str(character)
        return "".join(
            piece
            for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(character)
        )

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_list(pa.uint32())
        )


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a ``tokenizers`` JSON file so that executors don't need a local copy."""
    return spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )


def get_cached_encoder(shipped: Broadcast) -> Encoder:
    """Return the Python worker's encoder. It is stored on the broadcast so its word cache persists across tasks."""
    if "encoder" not in shipped.value:
        # Disable parallelism because each task has only one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        shipped.value["encoder"] = Encoder(shipped.value["definition"])
    return shipped.value["encoder"]


def pack_token_ids(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each sequence of token ids into one binary value of little-endian unsigned 32-bit integers."""
    offsets = (4 * bounds).astype(np.int32)
    content = ids.astype("<u4", copy=False)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.BinaryArray.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _splits_on_word_boundaries(parts: dict) -> bool:
    """Return whether the tokenizer config is GPT-2 or CLIP style, where no step crosses a word boundary."""

    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        return parts[stage].get(sequence_key, [parts[stage]]) if parts[stage] else []

    def splits_words(step: dict) -> bool:
        return step.get("use_regex", step["type"] == "ByteLevel") or step.get(
            "pattern"
        ) == {"Regex": _WORD_PATTERN}

    def is_word_local(step: dict) -> bool:
        if step["type"] == "ByteLevel":
            return not step["add_prefix_space"]
        if step["type"] == "Replace":
            return (step["pattern"], step["content"]) == ({"Regex": r"\s+"}, " ")
        return step["type"] in ("NFC", "Lowercase") or splits_words(step)

    all_steps = get_steps("normalizer", "normalizers") + get_steps(
        "pre_tokenizer", "pretokenizers"
    )
    return (
        any(map(splits_words, all_steps))
        and all(map(is_word_local, all_steps))
        and not parts["model"].get("dropout")
    )
