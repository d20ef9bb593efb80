"""Plan the merge of a source directory tree into a destination tree, using only file paths and sizes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    inline,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)

from mandicast.operators.frames import last_by

MERGE_MODES = ("skip", "overwrite", "keeplarger", "rename", "backup")


def merge_trees(
    source: DataFrame,
    destination: DataFrame,
    now: datetime,
    modes: Sequence[str] = ("skip",),
) -> DataFrame:
    """Return the merged file listing for each mode, given ``rel_path`` and ``size_bytes`` for both trees.

    On a path conflict, ``skip`` keeps the destination file, ``overwrite`` replaces it with the source file,
    and ``keeplarger`` replaces it only if the source file is larger. ``rename`` adds the source file with
    ``now`` as a timestamp suffix, and ``backup`` overwrites but keeps the old file as ``.bak``. Each row
    records the ``action`` taken, and the ``origin`` tree and ``origin_path`` of its content.
    """
    if unknown_modes := set(modes) - set(MERGE_MODES):
        raise ValueError(
            f"unknown merge mode {sorted(unknown_modes)}; use one of {MERGE_MODES}"
        )
    path = col("rel_path")
    mode = col("merge_mode")
    src_size = col("source")
    dest_size = col("destination")

    def build_entry(origin: str, action: str, target_path: Column = path) -> Column:
        return struct(
            target_path.alias("rel_path"),
            lit(origin).alias("origin"),
            col(origin).alias("size_bytes"),
            lit(action).alias("action"),
            path.alias("origin_path"),
        )

    stem = regexp_replace(path, r"\.[^./]*\z", "")
    extension = regexp_extract(path, r"\.[^./]*\z", 0)
    renamed = build_entry(
        "source", "renamed", concat(stem, lit(f"_{now:%Y%m%d_%H%M%S}"), extension)
    )
    backed_up = build_entry("destination", "backed_up", concat(path, lit(".bak")))
    untouched = build_entry("destination", "untouched")
    overwritten = build_entry("source", "overwritten")
    entries = (
        when(src_size.isNull(), array(untouched))
        .when(dest_size.isNull(), array(build_entry("source", "copied")))
        .when(mode == "overwrite", array(overwritten))
        .when(mode == "rename", array(untouched, renamed))
        .when(mode == "backup", array(overwritten, backed_up))
        .when((mode == "keeplarger") & (src_size > dest_size), array(overwritten))
        .when(
            (mode == "keeplarger") & (src_size < dest_size),
            array(build_entry("destination", "larger_kept")),
        )
        .otherwise(array(build_entry("destination", "skipped")))
    )
    sizes = source.select(path, col("size_bytes").alias("source")).join(
        destination.select(path, col("size_bytes").alias("destination")),
        "rel_path",
        "full",
    )
    merged = sizes.withColumn("merge_mode", explode(lit(list(modes)))).select(
        mode, inline(entries)
    )
    # A renamed or backed-up file replaces any other file at its new path.
    return last_by(merged, ["merge_mode", "rel_path"], [path != col("origin_path")])
