"""Helpers for byte spans: sorted, disjoint, half-open ranges over a text's UTF-8 bytes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit

SPANS_FIELD = "spans array<struct<start: int, end: int>>"


def remove_spans(
    content: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[list[tuple[int, int]], bytes]:
    """Return the spans as ``(start, end)`` pairs and ``content`` with those spans removed."""
    starts, ends = starts.tolist(), ends.tolist()
    remaining = b"".join(
        content[start:end] for start, end in zip([0, *ends], [*starts, len(content)])
    )
    return list(zip(starts, ends)), remaining


def covered_bytes(spans_col: str) -> Column:
    """Return the total length of the spans in bytes."""
    return aggregate(
        spans_col,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
