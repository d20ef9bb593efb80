"""Tests for column expressions against hand-computed expected values."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, decode, lit, lpad, unhex

from mandicast.functions import (
    dates,
    delimited,
    markup,
    numbers,
    paths,
    states,
    text,
    urls,
)

NBSP = "\N{NO-BREAK SPACE}"

EXAMPLES = {
    text.place_key: {
        " Rupa (F&V) ": "rupa_f_v",
        "a__b": "a_b",
        "मंडी": "म_ड",
        "--": "",
        "": None,
        None: None,
    },
    text.key_part: {" Rupa (F&V) ": "rupa_fv", f"Sāo{NBSP} A_1": "so_a_1", " ": ""},
    text.file_part: {" Rupa (F&V) ": "Rupa_FV", "St. A-1/x": "St._A-1x"},
    text.trimmed_or_null: {
        f"{NBSP}a  b\t": "a  b",
        "~x": "~x",
        "xé": "xé",
        "x\x85": "x",
        "\n": None,
        "": None,
    },
    states.state_key: {
        " ORISSA ": "odisha",
        "Daman&Diu": "dadra and nagar haveli and daman and diu",
        f"NCT  of{NBSP}Delhi": "delhi",
        "Uttaranchal": "uttarakhand",
        "North Orissa": "north orissa",
        None: "",
    },
    dates.price_date: {
        " 1 JAN 2025": date(2025, 1, 1),
        "02/03/2025": date(2025, 3, 2),
        "29-Feb-2024": date(2024, 2, 29),
        **dict.fromkeys(
            ["31/02/2025", "1 January 2025", "1 Jan 25", "0000-1-1", "2025-01-01T00"]
        ),
    },
    dates.weather_date: {
        "2025-8-7T23:59:00-11:00": date(2025, 8, 7),
        " 2025-08-07": None,
        "2025-08": None,
    },
    dates.general_date: {
        "03/25/2025": date(2025, 3, 25),
        "03/04/2025": date(2025, 4, 3),
    },
    numbers.price_number: {
        "2,425": 2425.0,
        " -.5e1": -5.0,
        "5.": 5.0,
        **dict.fromkeys(["N/A", "1d", "nan", "Infinity", "1e999", "9" * 400, "", "."]),
    },
    numbers.station_number: {"12.5 mm": 12.5, "- - -": None, "10-12": None},
    numbers.bulletin_number: {"10-12": 10.0, "to -3.5 °C": -3.5, "Nil": None},
    paths.folder_month: {
        "/d/2025/Aug/market/a": 8,
        "/JUNE/13/may.json": 6,
        "/00/a": None,
    },
    paths.name_date: {
        "market_20250803.json": date(2025, 8, 3),
        "2025-02-30 2025-03-01": None,
    },
    delimited.cells: {'a,"b,""c""",,"d': ["a", 'b,"c"', "", "d"], "": [""]},
    markup.text_of: {
        "<b a='>'>1</b> < 2 &amp;lt; &#65;&#x1F33E;&#0; &what; R&D": "1 < 2 &lt; A🌾&#0; &what; R&D"
    },
}

# From RFC 3986, section 5.4.
RESOLVED_LINKS = {
    "g:h": "g:h",
    "./g": "http://a/b/c/g",
    "g/": "http://a/b/c/g/",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "#s": "http://a/b/c/d;p?q#s",
    "": "http://a/b/c/d;p?q",
    ".": "http://a/b/c/",
    "../..": "http://a/",
    "../../../g": "http://a/g",
    "/./g": "http://a/g",
    "..g": "http://a/b/c/..g",
    "g;x=1/../y": "http://a/b/c/y",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "http:g": "http:g",
}


def evaluate_column_function(spark, function, inputs, data_type="string"):
    input_df = spark.createDataFrame(
        [(value,) for value in inputs], f"given {data_type}"
    )
    return dict(input_df.select("given", function(col("given"))).collect())


@pytest.mark.parametrize("function", EXAMPLES)
def test_column_function_returns_expected_values(spark, function):
    assert (
        evaluate_column_function(spark, function, EXAMPLES[function])
        == EXAMPLES[function]
    )


def test_resolve_url_matches_rfc_3986_examples(spark):
    def resolve_link(link):
        return urls.resolve_url(
            urls.split_url(lit("http://a/b/c/d;p?q")), urls.split_url(link)
        )

    assert (
        evaluate_column_function(spark, resolve_link, RESOLVED_LINKS) == RESOLVED_LINKS
    )


def test_get_url_parameter_returns_first_occurrence(spark):
    expected = {
        "?a=1+%2B&a=2": "1 +",
        "?ba=1&a": "",
        "?%61=9%": "9%",
        "?b=a=1#a=2": None,
        "a=1": None,
    }
    assert (
        evaluate_column_function(
            spark, lambda url: urls.get_url_parameter(url, "a"), expected
        )
        == expected
    )


def test_plain_decimal_avoids_scientific_notation(spark):
    expected = {
        85.0: "85.0",
        14.678: "14.678",
        -0.00004: "-0.00004",
        1e7: "10000000.0",
        None: None,
    }
    assert (
        evaluate_column_function(spark, numbers.plain_decimal, expected, "double")
        == expected
    )


def test_whitespace_regex_matches_whitespace_character_list(spark):
    chars_df = spark.range(1, 0xD800).select(
        decode(unhex(lpad(F.hex("id"), 4, "0")), "UTF-16BE")
    )
    whitespace_df = chars_df.toDF("letter").filter(col("letter").rlike(text.SPACE))
    assert sorted(row.letter for row in whitespace_df.collect()) == list(
        text.SPACE_CHARACTERS
    )


def test_date_spine_is_null_for_reversed_range(spark):
    expected = {
        date(2025, 1, 1): [date(2025, 1, 1), date(2025, 1, 2)],
        date(2025, 1, 3): None,
    }
    assert (
        evaluate_column_function(
            spark,
            lambda start: dates.date_spine(start, date(2025, 1, 2)),
            expected,
            "date",
        )
        == expected
    )
