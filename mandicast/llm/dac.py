"""Token file format based on directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each file dictionary-encodes its token ids by descending frequency and splits each code into chunks of ``CHUNK_BITS``,
least significant first. Level 0 stores the first chunk of every token, and each later level stores the next chunk of
the tokens that need one. A continuation bitmap flags those tokens, so a token's index in the next level is the number
of set bits before it. A rank directory stores that count for every 512th bit. A lookup takes a few small reads per level.

The layout is ``MAGIC``, the header size as a little-endian 64-bit integer, a JSON header with each
array's dtype, offset and length, and then the arrays:

* ``vocabulary``: the token id for each code
* ``doc_ids`` and ``doc_bounds``: the document ids, and their start offsets followed by the final end offset
* ``chunks<level>``, ``marks<level>`` (the continuation bitmap) and ``ranks<level>``; the last level has only chunks

Values carried to the next level are decremented by one, so that every code has a unique encoding.
"""

from __future__ import annotations

import json
from itertools import accumulate

import numpy as np
import pyarrow as pa

MAGIC = b"TOKDAC01"
CHUNK_BITS = (8, 4, 4, 8, 8)
RANK_BITS = 512


def serialize_token_file(
    token_ids: np.ndarray, doc_ids: np.ndarray, doc_bounds: np.ndarray
) -> bytes:
    """Encode the documents in the token file format."""
    counts = np.bincount(token_ids)
    vocabulary = np.argsort(-counts, kind="stable")
    arrays = {
        "vocabulary": vocabulary[: np.count_nonzero(counts)].astype("<u4"),
        "doc_ids": doc_ids.astype("<i8"),
        "doc_bounds": doc_bounds.astype("<i8"),
        **_encode_levels(np.argsort(vocabulary).astype(np.uint32)[token_ids]),
    }
    offsets = accumulate((array.nbytes for array in arrays.values()), initial=0)
    header = json.dumps(
        {
            name: [array.dtype.str, offset, len(array)]
            for (name, array), offset in zip(arrays.items(), offsets)
        }
    )
    return b"".join(
        [MAGIC, len(header).to_bytes(8, "little"), header.encode(), *arrays.values()]
    )


class TokenFile:
    """Random-access token file reader that fetches only the requested byte ranges."""

    def __init__(self, source: pa.NativeFile) -> None:
        self.source = source
        prefix = source.read_at(len(MAGIC) + 8, 0)
        if not prefix.startswith(MAGIC):
            raise ValueError("not a token file")
        header_size = int.from_bytes(prefix[len(MAGIC) :], "little")
        self.arrays = json.loads(source.read_at(header_size, len(prefix)))
        self.body = len(prefix) + header_size
        self.n_tokens = int(self.array("doc_bounds", self.arrays["doc_ids"][2], 1)[0])

    def array(self, name: str, start: int = 0, count: int | None = None) -> np.ndarray:
        """Read the named array, or a slice of it."""
        dtype, offset, length = self.arrays[name]
        item_size = np.dtype(dtype).itemsize
        count = length - start if count is None else count
        return np.frombuffer(
            self.source.read_at(
                count * item_size, self.body + offset + start * item_size
            ),
            dtype,
            count,
        )

    def token(self, position: int) -> int:
        """Return the token id at ``position`` without decoding other tokens."""
        if not 0 <= position < self.n_tokens:
            raise IndexError(f"the file has no token {position}")
        code, shift = 0, 0
        for level, bits in enumerate(CHUNK_BITS):
            byte = int(self.array(f"chunks{level}", position * bits // 8, 1)[0])
            code += ((byte >> position * bits % 8) % 2**bits + (level > 0)) << shift
            if f"marks{level}" not in self.arrays:
                break
            block, bit = divmod(position, RANK_BITS)
            bitmap = int.from_bytes(
                self.array(f"marks{level}", block * RANK_BITS // 8, RANK_BITS // 8),
                "little",
            )
            if not bitmap >> bit & 1:
                break
            position = (
                int(self.array(f"ranks{level}", block, 1)[0])
                + (bitmap % 2**bit).bit_count()
            )
            shift = shift + bits
        return int(self.array("vocabulary", code, 1)[0])

    def tokens(self) -> np.ndarray:
        """Return all token ids in order."""
        return self.array("vocabulary")[self._numbers(0, self.n_tokens)]

    def _numbers(self, level: int, count: int) -> np.ndarray:
        chunks = self.array(f"chunks{level}")
        if CHUNK_BITS[level] == 4:
            chunks = np.column_stack((chunks & 15, chunks >> 4)).ravel()
        codes = chunks[:count].astype(np.uint32)
        if f"marks{level}" in self.arrays:
            continued_indices = np.flatnonzero(
                np.unpackbits(self.array(f"marks{level}"), bitorder="little").view(bool)
            )
            codes[continued_indices] += (
                self._numbers(level + 1, len(continued_indices)) + 1
            ) << CHUNK_BITS[level]
        return codes


def _encode_levels(codes: np.ndarray) -> dict[str, np.ndarray]:
    arrays = {}
    for level, bits in enumerate(CHUNK_BITS):
        codes = np.pad(codes, (0, -len(codes) % RANK_BITS))
        chunks = (codes & (2**bits - 1)).astype(np.uint8)
        codes = codes >> bits
        arrays[f"chunks{level}"] = (
            chunks if bits == 8 else chunks[::2] | chunks[1::2] << 4
        )
        if not (has_next_chunk := codes > 0).any():
            break
        block_counts = np.count_nonzero(has_next_chunk.reshape(-1, RANK_BITS), axis=1)
        arrays[f"marks{level}"] = np.packbits(has_next_chunk, bitorder="little")
        arrays[f"ranks{level}"] = (block_counts.cumsum() - block_counts).astype("<u4")
        codes = codes[has_next_chunk] - 1
    return arrays
