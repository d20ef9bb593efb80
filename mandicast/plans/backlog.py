"""Find registered files that have not been parsed. The cost scales with the backlog, not the whole registry.

An ingest run is *settled* once all its files have a parse status, and is skipped from then on. Its completion marker is
named with a fingerprint of the run's part files, so it is invalidated if a later run with the same id appends more.
Markers are only an optimization: without one, the parse statuses are the source of truth.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import groupby
from posixpath import basename, dirname

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from mandicast.operators.bloom import apply_bloom_filter
from mandicast.sources.filesystem import make_folder, glob_paths
from mandicast.sources.layers import BRONZE_FILE_STATUS, BRONZE_FILES, feed_partitions
from mandicast.sources.storage import Partitions, Warehouse, make_fingerprint


class Backlog:
    """A point-in-time listing of the given feeds' ingest runs that have no completion marker."""

    def __init__(self, warehouse: Warehouse, feeds: Sequence[str]) -> None:
        self._spark = warehouse.spark
        self._registry = warehouse.table(BRONZE_FILES)
        self._status = warehouse.table(BRONZE_FILE_STATUS)
        self._marks = f"{self._status.path}/_settled"
        existing_markers = set(
            map(basename, glob_paths(self._spark, f"{self._marks}/*"))
        )
        self._open_runs = {
            f"{feed_partition}/{basename(run_dir)}": marker
            for feed_partition in feed_partitions(feeds)
            for run_dir, files in groupby(
                glob_paths(
                    self._spark, f"{self._registry.path}/{feed_partition}/*/part-*"
                ),
                dirname,
            )
            if (marker := make_fingerprint(*files)) not in existing_markers
        }

    def pending(
        self, modified_before: datetime | None = None
    ) -> tuple[DataFrame, set[str]]:
        """Return all parts of the registered files that have no parse status, along with their feeds.

        A Bloom filter limits the shuffle to statuses that are likely to belong to an open run.
        """
        run_partitions = list(self._open_runs)
        statuses = self._status.read(feed_partitions(_get_run_feeds(run_partitions)))
        parsed_files = apply_bloom_filter(
            statuses, self._registry.read(run_partitions), "file_id"
        )

        def filter_unparsed(entries: DataFrame) -> DataFrame:
            eligible_df = (
                entries.filter(col("modified_at") < modified_before)
                if modified_before
                else entries
            )
            return eligible_df.join(parsed_files, "file_id", "left_anti")

        if run_partitions and self._status.exists():
            run_partitions = self._registry.partitions_of(
                filter_unparsed(self._registry.read(run_partitions))
            )
        return filter_unparsed(self._registry.read(run_partitions)), _get_run_feeds(
            run_partitions
        )

    def settle(self) -> None:
        """Write a completion marker for each open run, recording that all its files have a parse status."""
        for marker in self._open_runs.values():
            make_folder(self._spark, f"{self._marks}/{marker}")


def _get_run_feeds(run_partitions: Partitions) -> set[str]:
    return {dirname(partition).removeprefix("feed=") for partition in run_partitions}
