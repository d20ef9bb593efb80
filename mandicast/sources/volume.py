"""The ``landing_volume`` Spark data source: one row per file in a directory tree, for batch or streaming reads.

Spark's built-in file sources skip empty files and names starting with ``_`` or a dot, and its file stream misses
overwritten files. An empty file indicates a failed download, so it must be listed. Only file metadata is read.

``first_day`` and ``last_day`` span the month of the first path segment like ``2025/Aug``, or the full date range if
there is none. Filters on these columns, and prefix filters on ``file_path``, are pushed down to prune folders.
"""

from __future__ import annotations

import hashlib
import json
import re
import sys
import time
import uuid
from calendar import monthrange
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import cached_property, lru_cache, partial
from itertools import batched, chain
from posixpath import dirname
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    Filter,
    GreaterThanOrEqual,
    InputPartition,
    LessThanOrEqual,
    StringStartsWith,
)

from mandicast.functions.paths import MONTH_BY_FOLDER
from mandicast.sources.filesystem import get_arrow_filesystem

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# How often a stream relists all folders, even those that appear unchanged, to detect files overwritten in place.
FULL_SCAN_INTERVAL_SECONDS = 3600
# A folder's mtime is trusted for change detection only after the folder has gone unmodified for this long.
QUIET_PERIOD_SECONDS = 120

_FOLDERS_PER_TASK = 8
_LISTING_THREADS = 32
_PACK_FOLDERS = 256
_PACK_FILES = 2**14
_OPEN_PACKS = 8
_FILES_PER_BATCH = 2**14
_DATED_FOLDER = re.compile(
    rf"/(?!0000)([0-9]{{4}})/({'|'.join(MONTH_BY_FOLDER)})/", re.IGNORECASE | re.ASCII
)
_LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size_bytes": pa.int64(),
        "first_day": pa.date32(),
        "last_day": pa.date32(),
    }
)

# (path, mtime in microseconds, size in bytes)
FileEntry = tuple[str, int, int]


class LandingVolume(DataSource):
    """Requires a fully qualified ``root`` and a ``tasks`` count; each stream also needs a ``folder`` and its own ``journal``."""

    @classmethod
    def name(cls) -> str:
        return "landing_volume"

    def schema(self) -> str:
        return "file_path string, modified_at timestamp, size_bytes bigint, first_day date, last_day date"

    def reader(self, schema: object) -> VolumeScan:
        return VolumeScan(self.options["root"], int(self.options["tasks"]))

    def streamReader(self, schema: object) -> VolumeWatch:
        return VolumeWatch(
            *(self.options[name] for name in ("root", "folder", "journal")),
            int(self.options["tasks"]),
        )


class VolumeScan(DataSourceReader):
    """Batch reader that lists just enough top-level folders during planning to give each task its own subtrees."""

    def __init__(self, root: str, tasks: int) -> None:
        self._root, self._tasks = root, tasks
        self._prefix = "/"
        self._start = date.min
        self._end = date.max

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Push down filters that prune entire folders and yield the rest for Spark to evaluate."""
        for predicate in filters:
            match predicate:
                case StringStartsWith(("file_path",), folder) if (
                    folder.startswith(self._prefix) and folder[-1] == "/"
                ):
                    self._prefix = folder
                case GreaterThanOrEqual(("last_day",), start):
                    self._start = max(self._start, start)
                case LessThanOrEqual(("first_day",), end):
                    self._end = min(self._end, end)
                case _:
                    yield predicate

    def partitions(self) -> list[InputPartition]:
        tree = _Tree(self._root)
        visited = []
        pending = deque(filter(self._is_wanted, [self._prefix[:-1]]))
        while pending and len(visited) + len(pending) < _FOLDERS_PER_TASK * self._tasks:
            visited.append(pending.popleft())
            pending.extend(filter(self._is_wanted, tree.contents(visited[-1])[1]))
        return _partition_round_robin(
            [*((path, False) for path in visited), *((path, True) for path in pending)],
            self._tasks,
        )

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return _rows(self._walk(partition.value))

    def _walk(
        self, start_folders: Iterable[tuple[str, bool]]
    ) -> Iterator[tuple[str, list[FileEntry]]]:
        tree = _Tree(self._root)
        pending = list(start_folders)
        while pending:
            folder, recursive = pending.pop()
            files, subfolders = tree.contents(folder)
            pending += [
                (subfolder, True)
                for subfolder in subfolders
                if recursive and self._is_wanted(subfolder)
            ]
            yield folder, files

    def _is_wanted(self, folder: str) -> bool:
        first_day, last_day = get_folder_date_range(folder)
        return last_day >= self._start and first_day <= self._end


class VolumeWatch(DataSourceStreamReader):
    """Emits each file when it first appears, regardless of its mtime, and again whenever its size or mtime changes.

    The offset counts the scans that detected a change. For each scan, the journal records the changed folders with their
    old and new listings, which tasks then diff. This makes batch replay deterministic and limits driver state to
    folder-level entries. Folders whose mtime shows that no entries were added or removed are not relisted.
    """

    def __init__(self, root: str, folder: str, journal: str, tasks: int) -> None:
        self._root = root
        self._folder = folder.rstrip("/")
        self._journal = journal
        self._tasks = tasks
        self._look = 0
        self._listings = {}
        self._quiet = {}
        self._swept_at = time.time()

    def initialOffset(self) -> dict:
        return {"look": 0}

    def latestOffset(self) -> dict:
        tree = _Tree(self._root)
        journal = _Tree(self._journal)
        self._catch_up(journal)
        if time.time() - self._swept_at > FULL_SCAN_INTERVAL_SECONDS:
            self._quiet, self._swept_at = {}, time.time()
        level, changes, inspect = (
            [self._folder],
            [],
            partial(self._inspect, tree=tree, journal=journal),
        )
        while level:
            states = _inspect_folders(inspect, level)
            changes += [
                (folder, self._listings.get(folder), state.listing)
                for folder, state in zip(level, states)
            ]
            level = [subfolder for state in states for subfolder in state.subfolders]
        if changes := [change for change in changes if change[1] != change[2]]:
            journal.write(f"/looks/{self._look + 1}", changes)
            self._catch_up(journal)
        return {"look": self._look}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        journal = _Tree(self._journal)
        before = {}
        after = {}
        for offset in range(start["look"] + 1, end["look"] + 1):
            for folder, old, new in journal.read(f"/looks/{offset}"):
                before.setdefault(folder, old)
                after[folder] = new
        changes = [(folder, before[folder], after[folder]) for folder in after]
        return _partition_round_robin(
            _split_into_chunks(changes, self._tasks), self._tasks
        )

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        journal = _Tree(self._journal)
        read_cached = lru_cache(_OPEN_PACKS)(journal.read)

        def load_listing(listing_id: str | None) -> set[FileEntry]:
            if not listing_id:
                return set()
            # Legacy journals predate pack files and store one file per listing.
            digest, _, pack = listing_id.partition("@")
            return set(
                map(
                    tuple,
                    (
                        read_cached(f"/packs/{pack}")[digest]
                        if pack
                        else read_cached(f"/listings/{digest}")
                    ),
                )
            )

        changes = chain.from_iterable(partition.value)
        return _rows(
            (folder, sorted(load_listing(new) - load_listing(old)))
            for folder, old, new in changes
        )

    def _catch_up(self, journal: _Tree) -> None:
        while journal.holds(f"/looks/{self._look + 1}"):
            self._look += 1
            self._listings |= {
                folder: new for folder, _, new in journal.read(f"/looks/{self._look}")
            }

    def _inspect(
        self, folders: Sequence[str], tree: _Tree, journal: _Tree
    ) -> list[_FolderListing]:
        pack_writer = _ListingJournal(journal)
        states = [
            self._state_of(*entry, tree, pack_writer)
            for entry in zip(folders, tree.times_of(folders))
        ]
        pack_writer.flush()
        return states

    def _state_of(
        self, folder: str, mtime: int | None, tree: _Tree, pack_writer: _ListingJournal
    ) -> _FolderListing:
        if (
            state := self._quiet.pop(folder, None)
        ) is None or state.changed_at != mtime:
            files, subfolders = tree.contents(folder)
            state = _FolderListing(
                mtime,
                self._listing_of(folder, files, pack_writer) if files else None,
                subfolders,
            )
            # Don't cache folders that changed recently or have no mtime (object stores don't track one).
            if (
                not mtime
                or max([mtime, *(file[1] for file in files)])
                > (time.time() - QUIET_PERIOD_SECONDS) * 1e6
            ):
                return state
        return self._quiet.setdefault(folder, state)

    def _listing_of(
        self, folder: str, files: list[FileEntry], pack_writer: _ListingJournal
    ) -> str:
        digest = hashlib.sha256(json.dumps(files).encode()).hexdigest()
        previous_id = self._listings.get(folder) or ""
        return (
            previous_id
            if previous_id.startswith(digest)
            else pack_writer.add(digest, files)
        )


def get_folder_date_range(folder: str) -> tuple[date, date]:
    """Return the first and last day of the month in a folder's path, or the full date range if it has none."""
    if not (date_match := _DATED_FOLDER.search(f"{folder}/")):
        return date.min, date.max
    year = int(date_match[1])
    month = MONTH_BY_FOLDER[date_match[2].lower()]
    return date(year, month, 1), date(year, month, monthrange(year, month)[1])


class _FolderListing(NamedTuple):
    changed_at: int | None
    listing: str | None
    subfolders: list[str]


class _ListingJournal:
    """Buffers many folder listings into one journal pack file, since creating a file costs more than listing a folder."""

    def __init__(self, journal: _Tree) -> None:
        self._journal = journal
        self._name = uuid.uuid4().hex
        self._listings = {}
        self._files = 0

    def add(self, digest: str, files: list[FileEntry]) -> str:
        """Buffer a listing and return its ID, which can be resolved after the next ``flush``."""
        if self._files >= _PACK_FILES:
            self.flush()
        self._listings[digest] = files
        self._files += len(files)
        return f"{digest}@{self._name}"

    def flush(self) -> None:
        if self._listings:
            self._journal.write(f"/packs/{self._name}", self._listings)
            self._name, self._listings, self._files = uuid.uuid4().hex, {}, 0


class _Tree:
    """Filesystem access relative to a root. All paths start with a slash."""

    def __init__(self, root: str) -> None:
        self._root = root

    @cached_property
    def _opened(self) -> tuple[FileSystem, str]:
        return get_arrow_filesystem(self._root)

    def contents(self, folder: str) -> tuple[list[FileEntry], list[str]]:
        fs, base = self._opened
        entries = fs.get_file_info(FileSelector(base + folder, allow_not_found=True))
        files = [
            (entry.path[len(base) :], entry.mtime_ns // 1000, entry.size)
            for entry in entries
            if entry.is_file
        ]
        return sorted(files), sorted(
            entry.path[len(base) :]
            for entry in entries
            if entry.type == FileType.Directory
        )

    def times_of(self, paths: Sequence[str]) -> list[int | None]:
        fs, base = self._opened
        return [
            (entry.mtime_ns or 0) // 1000 or None
            for entry in fs.get_file_info([base + path for path in paths])
        ]

    def holds(self, path: str) -> bool:
        fs, base = self._opened
        return fs.get_file_info(base + path).is_file

    def read(self, path: str) -> list | dict:
        fs, base = self._opened
        with fs.open_input_stream(base + path, "zstd") as source:
            return json.loads(source.read())

    def write(self, path: str, value: list | dict) -> None:
        fs, base = self._opened
        temp_path = f"{dirname(base + path)}/{uuid.uuid4().hex}.unfinished"
        fs.create_dir(dirname(temp_path))
        with fs.open_output_stream(temp_path, "zstd") as sink:
            sink.write(json.dumps(value).encode())
        fs.move(temp_path, base + path)


def _inspect_folders(
    inspect: Callable[[Sequence[str]], list[_FolderListing]], folders: list[str]
) -> list[_FolderListing]:
    """Inspect folders, in parallel only if the first chunk is I/O-bound, since threads otherwise just add contention."""
    first_chunk, *remaining_chunks = _split_into_chunks(folders, _LISTING_THREADS)
    wall_start = time.monotonic()
    cpu_start = time.thread_time()
    states = inspect(first_chunk)
    is_io_bound = time.monotonic() - wall_start > 3 * (time.thread_time() - cpu_start)
    with ThreadPoolExecutor(_LISTING_THREADS if is_io_bound else 1) as pool:
        return list(chain(states, *pool.map(inspect, remaining_chunks)))


def _split_into_chunks(items: list, num_workers: int) -> list[tuple]:
    """Split into contiguous chunks, so adjacent folders stay together and each task reads only a few pack files."""
    return list(batched(items, min(len(items) // num_workers + 1, _PACK_FOLDERS)))


def _partition_round_robin(items: list, tasks: int) -> list[InputPartition]:
    return [
        InputPartition(items[task::tasks])
        for task in range(max(min(tasks, len(items)), 1))
    ]


def _rows(
    folders: Iterable[tuple[str, Sequence[FileEntry]]],
) -> Iterator[pa.RecordBatch]:
    listings = (
        (get_folder_date_range(folder), files) for folder, files in folders if files
    )
    for rows in batched(
        ((*file, *date_range) for date_range, files in listings for file in files),
        _FILES_PER_BATCH,
    ):
        yield pa.record_batch(list(map(list, zip(*rows))), schema=_LISTING_SCHEMA)
