"""Helpers for building small test corpora. All text is synthetic."""

import random
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

# Names of the operators' output and intermediate columns.
COLLIDING_COLUMN_NAMES = (
    "spans kept n_shared score Score_2 lang_pred n_words n_hit item_ids contaminated offences shard slot given added "
    "riding row key tie rank size count first new suspect firsts anchor start load home bands class_id items range_no "
    "crowd tile digest n_bytes n_shingles component_id phrase stripe content position windows group page place"
).split()


def make_random_text(seed, num_words, alphabet=string.ascii_lowercase):
    """Generate a deterministic sequence of random words that differs for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def replace_random_words(text, num_edits, rng):
    """Replace ``num_edits`` randomly chosen words in the text with new random words."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = make_random_text(rng.random(), 1)
    return " ".join(words)


def corpus(spark, texts):
    """Create a ``(doc_id, text)`` DataFrame from tuples, or from strings using their index as the ID."""
    pairs = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, pair)) for pair in pairs], schema)
    )


def add_conflicting_columns(df):
    """Add columns that may collide with operator columns, each with its own name as a literal value."""
    return df.select(
        "*", *(lit(name).alias(name) for name in [*COLLIDING_COLUMN_NAMES, "odd.name"])
    )


def assert_column_conflicts_resolved(result_df, added):
    """Assert that each conflicting column appears once and is overwritten only if listed in ``added``."""
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    rows = result_df.collect()
    assert rows
    for name in [*COLLIDING_COLUMN_NAMES, "odd.name"]:
        assert all((row[name] == name) == (name not in added) for row in rows), name


def collect_by_id(df):
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def read_sample_rows(folder, table_name="documents"):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def read_sample_texts(folder):
    return dict(
        sorted((row["doc_id"], row["text"]) for row in read_sample_rows(folder))
    )
