"""Files of many blocks give the same results as small ones. The tests shrink the block instead of growing the file."""

import gzip
import io
import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from mandicast.plans import files, parsing, registry
from mandicast.sources import contents, strict_json
from mandicast.sources.json_decoding import Document, is_json, record_fields
from mandicast.sources.landing import read_landing
from mandicast.sources.payloads import read_payloads
from mandicast.sources.storage import Warehouse
from tests.brute_force import files as slow_files
from tests.support import (
    assert_same_rows,
    parse_utc,
    collect_rows,
    table_rows,
    write_tables,
    write_volume,
)

JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(max_size=30),
    lambda inner: st.lists(inner, max_size=4)
    | st.dictionaries(st.sampled_from(["records", "data", "x"]), inner),
)


@pytest.fixture(scope="module")
def data_dir(awkward_dir, tmp_path_factory):
    """The awkward files as a real volume that is read a few bytes at a time."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(contents, "BLOCK_BYTES", 50)
        yield write_volume(
            tmp_path_factory.mktemp("volume"), table_rows(awkward_dir, "landed_files")
        )


def items_of(spark, texts):
    stored = spark.createDataFrame(
        [(str(n), text.encode()) for n, text in enumerate(texts)],
        "file_path string, file_bytes binary",
    )
    return strict_json.parse_json_items(
        read_payloads(stored.withColumn("data_format", lit("jsonl"))), ["file_path"]
    )


def test_archives_may_unpack_to_more_than_a_row_or_batch_holds(spark, tmp_path):
    line = json.dumps({"note": "x" * 1011}).encode() + b"\n"
    archive = {
        "file_path": "/landing/prices/c/a.jsonl.gz",
        "modified_at": parse_utc("2025-01-01"),
    }
    folder = write_tables(
        tmp_path,
        landed_files=[archive | {"file_bytes": gzip.compress(line * 2**14) * 130}],
    )
    assert files.capture_payloads(spark, folder).first()[3:] == (
        "ok",
        130 * 2**24,
        130 * 2**14,
    )


def test_many_tasks_read_one_large_file_and_number_it_as_one_would(
    spark, tmp_path, monkeypatch
):
    # Made up for the test: blank and broken lines, a line of many blocks, and bad UTF-8 at the very end.
    lines = [
        json.dumps(
            {"n": n, "note": "é" * (900 if n == 7 else n % 9)}, ensure_ascii=False
        )
        for n in range(300)
    ]
    content = "\n".join(
        line[: 5 * (n % 13)] if n % 5 == 0 else line for n, line in enumerate(lines)
    ).encode()
    landed = [
        {
            "file_path": f"/landing/trades/c/{name}.jsonl",
            "modified_at": parse_utc("2025-01-01"),
            "file_bytes": content + end,
        }
        for name, end in (("sound", b""), ("damaged", b"\xff"))
    ]
    volume = write_volume(tmp_path / "volume", landed)
    snapshot = write_tables(tmp_path / "tables", landed_files=landed)
    monkeypatch.setattr(contents, "BLOCK_BYTES", 200)

    parts = files.read_feed_payloads(spark, volume).filter("payload_state = 'ok'")
    parts = sorted(parts.select("part_no", spark_partition_id(), "payload").collect())
    assert "".join(part.payload for part in parts).encode() == content
    assert len({part[1] for part in parts}) >= min(
        spark.sparkContext.defaultParallelism, 4
    )
    for job in (files.capture_payloads, files.quarantine_records):
        assert_same_rows(
            job(spark, volume), getattr(slow_files, job.__name__)(snapshot)
        )


def test_wanted_endings_reach_the_scan(spark, small_dir, capsys):
    read_landing(
        spark, small_dir, "/landing/prices/", ("01.jsonl.gz", "02.jsonl.gz")
    ).explain("formatted")
    assert (
        "Or(StringEndsWith(file_path,01.jsonl.gz),StringEndsWith(file_path,02.jsonl.gz))"
        in capsys.readouterr().out
    )


def test_records_keep_the_spelling_of_numbers_and_the_last_of_a_repeated_name(spark):
    rows = items_of(
        spark,
        ['{"a": 1.50, "b": "\\u00e9\\"", "a": 2E3}\r\n\n{"c": null, "d": true}\n'],
    ).collect()
    assert [
        (row.line_index, row.record_no, row.fields, row.non_numbers) for row in rows
    ] == [
        (0, 1, {"a": "2E3", "b": 'é"'}, ["b"]),
        (2, 2, {"c": None, "d": "true"}, ["c", "d"]),
    ]


def test_lines_that_are_nearly_right_come_out_as_the_decoder_reads_them(spark):
    # Made up for the test: valid lines with one character changed, added or dropped.
    draw = random.Random(1)
    lines = [
        "{}",
        "{ }",
        '{"":""}',
        '{"a":"null"}',
        json.dumps({"long": "\\\n" * 200_000}),
    ]
    for _ in range(4000):
        line = '{"a": -10.50e+2, "b" :"x\\"\\u00e9\\\\:,", "c":null,"a":true, "d":0}'
        place = draw.randrange(len(line) + 1)
        lines.append(
            line[:place]
            + draw.choice(["", *'{}[]",:\\ \t\r\x00\x0b-+.eE019abdu/é'])
            + line[place + draw.randint(0, 1) :]
        )
    found = {
        int(row["file_path"]): row
        for row in collect_rows(items_of(spark, lines).filter("record_no = 1"))
    }
    for number, line in enumerate(lines):
        assert (
            (True, dict(found[number]["fields"])) if number in found else (False, None)
        ) == record_fields(line), line


def test_depth_does_not_make_a_valid_line_broken():
    nested = "[" * 100_000 + '{"a": "]"}' + "]" * 100_000
    assert record_fields(f'{{"deep": {nested}, "flat": "x"}}') == (
        True,
        {"deep": nested, "flat": "x"},
    )
    assert not any(
        map(
            is_json,
            (nested[:-1], nested + "]", nested.replace(":", ","), nested[:-1] + "}"),
        )
    )


@settings(deadline=None, max_examples=300)
@given(
    JSON_VALUES,
    st.sampled_from([None, 2]),
    st.integers(1, 40),
    st.sampled_from(["", " x", "]"]),
)
def test_a_document_gives_the_same_records_in_blocks_of_any_size(
    value, indent, block_size, after
):
    arrays = (
        [value]
        if not isinstance(value, dict)
        else [value.get("records"), value.get("data")]
    )
    expected = (
        []
        if after
        else next((each for each in arrays if isinstance(each, list)), [value])
    )
    document = Document(
        lambda: io.StringIO(json.dumps(value, indent=indent) + after),
        ("records", "data"),
        block_size,
    )
    assert [json.loads(record) for record in document.records()] == expected


@pytest.mark.parametrize(
    "job",
    [
        files.fingerprint_files,
        files.capture_payloads,
        files.quarantine_records,
        files.read_date_range,
        files.convert_json_to_jsonl,
        files.unpack_futures_archives,
        registry.register_trade_files,
        parsing.parse_price_files,
        parsing.load_futures_files,
    ],
)
def test_jobs_lose_nothing_between_blocks(result_of, awkward_dir, job):
    def fixed(rows):
        return [
            {
                name: value
                for name, value in row.items()
                if name not in ("record_json", "record_hash")
            }
            for row in rows
        ]

    assert_same_rows(
        fixed(result_of(job)), fixed(getattr(slow_files, job.__name__)(awkward_dir))
    )


def test_a_merge_copies_every_block(spark, data_dir, awkward_dir, output_dir):
    files.merge_mirror(spark, data_dir, output_dir)
    blocks = (
        Warehouse(spark, output_dir)
        .table(files.MERGED_TREES)
        .read()
        .orderBy("block_no")
        .collect()
    )
    merged = {}
    for block in blocks:
        merged[block.rel_path] = merged.get(block.rel_path, b"") + block.file_bytes
    trees = (
        (root, file)
        for root in ("/mirror/", "/landing/")
        for file in slow_files.landed(awkward_dir, root)
    )
    assert merged == {
        file["file_path"].removeprefix(root): file["file_bytes"] for root, file in trees
    }
    assert len(blocks) > len(merged)
