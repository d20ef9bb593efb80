"""Tests for Python worker usage. Each Python plan node in a task needs its own process, adding to executor memory."""

import re

import pytest
from pyspark.sql.functions import lit

from mandicast.operators import answers, records
from mandicast.sources import contents, strict_json
from mandicast.sources.payloads import read_payloads
from mandicast.sources.tables import WEB_RESPONSES, read_table
from tests.support import assert_same_rows, parse_utc, create_df


def count_python_plan_nodes(df):
    return len(
        re.findall(
            "MapInArrow|ArrowEvalPython",
            df._jdf.queryExecution().optimizedPlan().toString(),
        )
    )


@pytest.mark.parametrize("block_size", [7, contents.BLOCK_BYTES])
def test_whole_document_parsing_matches_line_parsing(spark, monkeypatch, block_size):
    # Synthetic data: a mix of valid, empty, truncated and otherwise malformed documents.
    texts = [
        "",
        " ",
        "[]",
        "null",
        "12",
        '"é"',
        "[1, 2",
        "[1] x",
        "[NaN]",
        "\ufeff[1]",
        '{"a": 1}\n{"a": 2}',
        '{\r\n "records": [{"a": 1.50}]\r}',
        '[{"a":\r"\u2028é", "a": "\\ud800", "b": {"c": [\n]}}, null, [], "x"]',
        "[" + ",\n".join(f'{{"n": {n}, "name": "मंडी"}}' for n in range(3000)) + "]",
    ]
    monkeypatch.setattr(contents, "BLOCK_BYTES", block_size)
    rows = [(str(i), "json", text.encode()) for i, text in enumerate(texts)]
    files_df = create_df(
        spark, rows, "file_path string, data_format string, file_bytes binary"
    )
    documents_df = read_payloads(files_df, text="stored").withColumn(
        strict_json.IS_DOCUMENT, lit(True)
    )
    assert_same_rows(
        *(
            strict_json.parse_json_items(df, ["file_path"])
            for df in (documents_df, read_payloads(files_df))
        )
    )


def test_filtering_valid_trade_responses_decodes_only_once(spark, awkward_dir):
    parsed_df = answers.parse_trade_responses(
        read_table(spark, awkward_dir, WEB_RESPONSES)
    )
    valid_df = parsed_df.filter("problem IS NULL")
    expected = {
        row.response_id: row.records
        for row in parsed_df.collect()
        if row.problem is None
    }
    assert (
        expected
        and {row.response_id: row.records for row in valid_df.collect()} == expected
    )
    assert count_python_plan_nodes(valid_df) == 1
