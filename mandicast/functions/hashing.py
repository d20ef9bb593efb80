"""Deterministic file and row identifiers, as lowercase hex hashes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    isnull,
    lit,
    md5,
    sha1,
    sha2,
    substring,
    xxhash64,
)

from mandicast.functions.text import ColumnOrName, as_column, null_as_empty

ID_DIGITS = 32

ALGORITHMS = {
    "md5": md5,
    "sha1": sha1,
    **{f"sha{bits}": partial(sha2, numBits=bits) for bits in (224, 256, 384, 512)},
}


def content_hash(content: ColumnOrName, algorithm: str = "sha256") -> Column:
    """Hash binary or text content only, so identical copies share a hash."""
    if algorithm not in ALGORITHMS:
        raise ValueError(
            f"unknown hash algorithm {algorithm!r}; use one of {tuple(ALGORITHMS)}"
        )
    return ALGORITHMS[algorithm](content)


def file_id(
    path: ColumnOrName, content: ColumnOrName, algorithm: str = "sha256"
) -> Column:
    """Hash a file's path and stored bytes, so the same content at another path gets a new id."""
    return content_hash(
        concat(as_column(path).cast("binary"), lit(b"\0"), content), algorithm
    )


def metadata_hash(*fields: ColumnOrName, algorithm: str = "sha256") -> Column:
    """Hash metadata such as path and size to identify a file without reading its content."""
    terminated_fields = (
        concat(as_column(field).cast("string"), lit("\0")) for field in fields
    )
    return content_hash(concat(*terminated_fields), algorithm)


def concat_id_parts(*parts: ColumnOrName) -> Column:
    """Concatenate the parts with ``|``. Nulls become empty strings to preserve positions."""
    return concat_ws(
        "|", *(null_as_empty(as_column(part).cast("string")) for part in parts)
    )


def stable_id(*parts: ColumnOrName) -> Column:
    """Build a deterministic row id from ``parts`` that is stable across runs."""
    return substring(sha2(concat_id_parts(*parts), 256), 1, ID_DIGITS)


def record_hash(measures: Sequence[str]) -> Column:
    """Hash the measure columns for equality comparison. Adding zero normalizes -0.0 to 0.0."""
    return stable_id(*(col(measure) + 0.0 for measure in measures))


def rows_digest(columns: Sequence[str]) -> Column:
    """Compute an order-independent checksum of all rows. Null flags distinguish nulls in different columns."""
    return F.sum(xxhash64(*columns, *map(isnull, columns)).cast("decimal(28)"))
