"""Change feed for a stored table, recording the keys and dates that each write may have changed.

Entries are logged ahead of the write, so after a failure the feed may over-report changes but never misses any.
"""

from __future__ import annotations

from posixpath import basename, dirname

from pyspark.sql import DataFrame, SparkSession

from mandicast.sources.filesystem import make_folder, glob_paths

_LISTED, _UNKNOWN = "_SUCCESS", "_ANYTHING"


class ChangeFeed:
    """A directory of sequentially numbered change entries. ``empty_df`` is an empty DataFrame with their schema."""

    def __init__(self, spark: SparkSession, folder: str, empty_df: DataFrame) -> None:
        self._spark = spark
        self._folder = folder
        self._nothing = empty_df

    def position(self) -> int:
        """Return the sequence number of the latest entry, or 0 if the feed is empty."""
        return max(
            (
                int(basename(entry_path))
                for entry_path in glob_paths(self._spark, f"{self._folder}/*")
            ),
            default=0,
        )

    def add(self, changed_keys: DataFrame | None) -> None:
        """Log an upcoming write. Pass None if it may change any row."""
        entry_path = f"{self._folder}/{self.position() + 1:09}"
        if changed_keys is None:
            make_folder(self._spark, f"{entry_path}/{_UNKNOWN}")
        else:
            changed_keys.distinct().write.parquet(entry_path)

    def since(self, position: int) -> DataFrame | None:
        """Return the changes logged after ``position``, or None if any row may have changed.

        Incomplete entries are skipped because their table writes never started.
        """
        markers = glob_paths(self._spark, f"{self._folder}/*/{{{_LISTED},{_UNKNOWN}}}")
        entries = {
            dirname(marker): basename(marker)
            for marker in markers
            if int(basename(dirname(marker))) > position
        }
        if _UNKNOWN in entries.values():
            return None
        return (
            self._spark.read.schema(self._nothing.schema).parquet(*entries)
            if entries
            else self._nothing
        )
