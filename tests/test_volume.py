"""Tests that scanning a directory tree on disk returns the same results as reading its snapshot table."""

import hashlib
import os
import re
from datetime import date

import pytest
from pyspark.sql.datasource import GreaterThanOrEqual, LessThanOrEqual

from mandicast.plans import backfill, files, registry
from mandicast.sources import contents, landing
from mandicast.sources.storage import Warehouse
from mandicast.sources.volume import VolumeScan, VolumeWatch, _Tree
from tests.brute_force import files as slow_files
from tests.support import (
    assert_same_rows,
    parse_utc,
    collect_rows,
    table_rows,
    write_tables,
    write_volume,
)


@pytest.fixture(scope="module")
def volume(sample_dir, tmp_path_factory):
    return write_volume(
        tmp_path_factory.mktemp("a volume"), table_rows(sample_dir, "landed_files")
    )


@pytest.fixture
def listed(monkeypatch):
    """Record the directories listed in the current process."""
    list_folder, folders = _Tree.contents, []
    monkeypatch.setattr(
        _Tree,
        "contents",
        lambda tree, folder: folders.append(folder) or list_folder(tree, folder),
    )
    return folders


def landed(path, content):
    return {
        "file_path": path,
        "modified_at": parse_utc("2025-01-01"),
        "file_bytes": content,
    }


def test_scan_finds_all_files_including_empty(spark, sample_dir, volume):
    snapshot = collect_rows(landing.read_landing(spark, sample_dir))
    assert any(row["size_bytes"] == 0 for row in snapshot)
    blocks_df = contents.read_content_blocks(landing.read_landing(spark, volume))
    assert_same_rows(
        blocks_df.withColumnRenamed("content", "file_bytes").drop("volume", "block_no"),
        snapshot,
    )


@pytest.mark.parametrize(
    "job",
    [registry.register_price_files, files.read_date_range, backfill.plan_feed_backfill],
)
def test_jobs_run_directly_on_volume(spark, sample_dir, volume, job):
    assert_same_rows(job(spark, volume), getattr(slow_files, job.__name__)(sample_dir))


def test_missing_volume_raises_but_missing_feed_reads_as_empty(spark, tmp_path):
    assert landing.read_landing(spark, str(tmp_path), "/landing/prices/").count() == 0
    with pytest.raises(FileNotFoundError):
        landing.read_landing(spark, str(tmp_path / "typo"))


def test_date_filter_prunes_other_months_but_scans_undated_folders(
    spark, tmp_path, capsys, listed
):
    expected_folders = ["c1/2025/Aug", "c2/2025/08/retry", "c1/undated", "c1/2025"]
    day = date(2025, 8, 31)
    pruned_folders = [
        "c1/2025/Sep",
        "c39/2025/july",
        "../trades",
        *(f"c{n}/2024/Aug" for n in range(40)),
    ]
    volume = write_volume(
        tmp_path,
        [
            landed(f"/landing/prices/{folder}/a.jsonl", b"")
            for folder in expected_folders + pruned_folders
        ],
    )
    files_df = landing.read_landing(
        spark, volume, "/landing/prices/", start=day, end=day
    )
    assert {row.file_path for row in files_df.collect()} == {
        f"/landing/prices/{folder}/a.jsonl" for folder in expected_folders
    }
    filtered_df = landing.scan_volume(spark, volume).filter(
        f"last_day >= '{day}' AND file_path LIKE '/landing/%'"
    )
    filtered_df.explain("formatted")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(last_day.*StringStartsWith",
        capsys.readouterr().out,
    )

    reader = VolumeScan(f"file:{volume}", tasks=2)
    assert not list(
        reader.pushFilters(
            [
                GreaterThanOrEqual(("last_day",), day),
                LessThanOrEqual(("first_day",), day),
            ]
        )
    )
    assert (
        sum(
            len(batch)
            for partition in reader.partitions()
            for batch in reader.read(partition)
        )
        == len(expected_folders) + 1
    )
    assert not {f"/landing/prices/{folder}" for folder in pruned_folders} & set(listed)


def test_stream_reader_replays_offsets_and_lists_only_changed_folders(tmp_path, listed):
    def create_reader():
        return VolumeWatch(
            f"file:{tmp_path}/volume", "/landing/", f"file:{tmp_path}/journal", tasks=2
        )

    def read_paths(start, end):
        partitions = create_reader().partitions({"look": start}, {"look": end})
        return sorted(
            path
            for partition in partitions
            for batch in create_reader().read(partition)
            for path in batch["file_path"].to_pylist()
        )

    volume = write_volume(
        tmp_path / "volume",
        [landed("/landing/a/1", b"x"), landed("/landing/b/.2", b"")],
    )
    for folder in ("", "/a", "/b"):
        os.utime(f"{volume}/landing{folder}", (1, 1))
    active_reader = create_reader()
    assert (
        active_reader.latestOffset()
        == active_reader.latestOffset()
        == create_reader().latestOffset()
        == {"look": 1}
    )

    listed.clear()
    write_volume(volume, [landed("/landing/b/_3", b"")])
    assert active_reader.latestOffset() == {"look": 2} and listed == ["/landing/b"]
    write_volume(volume, [landed("/landing/a/1", b"rewritten")])
    assert create_reader().latestOffset() == {"look": 3}
    assert read_paths(0, 1) == ["/landing/a/1", "/landing/b/.2"]
    assert (read_paths(1, 2), read_paths(2, 3), len(read_paths(0, 3))) == (
        ["/landing/b/_3"],
        ["/landing/a/1"],
        3,
    )


def test_stream_reader_coalesces_folder_listings_and_resumes_older_journal(tmp_path):
    paths = sorted(f"/landing/{i}/a" for i in range(640))
    write_volume(
        tmp_path / "volume",
        [landed(path, b"") for path in ["/landing/0/known", *paths]],
    )
    journal = _Tree(f"file:{tmp_path}/journal")
    journal.write(
        "/listings/abc",
        [("/landing/0/known", int(parse_utc("2025-01-01").timestamp() * 1e6), 0)],
    )
    journal.write("/looks/1", [("/landing/0", None, "abc")])

    reader = VolumeWatch(
        f"file:{tmp_path}/volume", "/landing/", f"file:{tmp_path}/journal", tasks=2
    )
    batches = [
        batch
        for partition in reader.partitions({"look": 1}, reader.latestOffset())
        for batch in reader.read(partition)
    ]
    assert (
        sorted(path for batch in batches for path in batch["file_path"].to_pylist())
        == paths
    )
    assert len(batches) == 2 and len(list((tmp_path / "journal").rglob("*"))) < 64


def test_oversize_files_are_registered_with_placeholder_payload(
    spark, tmp_path, output_dir
):
    volume = write_volume(
        tmp_path,
        [landed(f"/landing/prices/c/{n}.jsonl", b"{}\n" * n) for n in (2, 5, 9)],
    )
    warehouse = Warehouse(spark, output_dir)
    registry.register_files(
        warehouse, files.read_feeds(spark, volume), "first", max_payload_bytes=10
    )
    registry_df = registry.read_registry(warehouse).orderBy("file_path")
    assert registry_df.select(
        "payload_state", "raw_payload", "row_count"
    ).collect() == [
        ("ok", "{}\n{}\n", 2),
        ("too_large", "[PAYLOAD_TOO_LARGE: 15 bytes]", 1),
        ("too_large", "[PAYLOAD_TOO_LARGE: 27 bytes]", 1),
    ]
    for path, size, file_id in registry_df.select(
        "file_path", "size_bytes", "file_id"
    ).collect():
        assert (
            file_id
            == hashlib.sha256(path.encode() + b"\0" + b"{}\n" * (size // 3)).hexdigest()
        )


def test_hidden_files_are_registered_and_rerun_skips_unchanged_files(
    spark, tmp_path, output_dir
):
    names = [
        "a.jsonl",
        "_b.jsonl",
        ".d.jsonl",
        "_retry/c.jsonl",
        "1/2/3/4/.5/deep.jsonl",
    ]
    paths = sorted(f"/landing/prices/c/{name}" for name in names)

    def ingest_files(content, **options):
        write_volume(tmp_path / "volume", [landed(path, content) for path in paths])
        return (
            registry.register_landed_files(
                spark, str(tmp_path / "volume"), output_dir, **options
            )
            .first()
            .files_ingested
        )

    # A content change that preserves size and modification time is only detected by rereading the file.
    assert (
        ingest_files(b"1\n"),
        ingest_files(b"2\n"),
        ingest_files(b"2\n", rehash=True),
    ) == (5, 0, 5)
    registry_df = registry.register_price_files(
        spark, str(tmp_path / "volume"), output_dir
    ).select("file_path", "run_no")
    assert sorted(registry_df.collect()) == [
        (path, run_no) for path in paths for run_no in (1, 3)
    ]


def test_malformed_json_does_not_fail_job(spark, tmp_path):
    # Synthetic input: an unpaired surrogate, and nesting deep enough to overflow the decoder's stack.
    content = b'{"apmc": "a\\ud800b", "created_at": "2025-01-01"}\n' + b"[" * 200_000
    data_dir = write_tables(
        tmp_path, landed_files=[landed("/landing/trades/c/a.jsonl", content)]
    )
    assert [
        row.field_count for row in files.explode_payloads(spark, data_dir).collect()
    ] == [2]
    assert files.quarantine_records(spark, data_dir).select(
        "item_index", "reason"
    ).collect() == [(1, "broken_line")]


def test_fingerprints_support_custom_algorithm_and_modification_time(spark, tmp_path):
    data_dir = write_tables(tmp_path, landed_files=[landed("/a", b"xy")])
    (row,) = files.fingerprint_files(
        spark, data_dir, algorithm="md5", with_time=True
    ).collect()
    hash_inputs = (
        b"/a\0xy",
        b"xy",
        b"\0".join([b"/a", b"2", b"1735689600000000", b""]),
    )
    assert row[1:4] == tuple(
        hashlib.md5(content).hexdigest() for content in hash_inputs
    )
