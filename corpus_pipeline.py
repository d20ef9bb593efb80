"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns. Results are materialized between stages, so losing an executor recomputes at most part
of one stage.

Every stage returns empty output for empty input and reads texts of any length without truncation. Extra columns,
regardless of name, and nulls outside ``doc_id`` and ``text`` are passed through unchanged.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from mandicast.llm.decontamination import drop_contaminated
from mandicast.llm.frames import new_shared_path, materialize_parquet
from mandicast.llm.language import filter_by_language, train_language_model
from mandicast.llm.near_dedup import drop_near_duplicates
from mandicast.llm.packing import assemble_sequences
from mandicast.llm.queries import held_out, packing_plan, read_corpus_table
from mandicast.llm.suffix_dedup import deduplicate_substrings


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or do not match exactly one language labeled in ``docs``.

    Texts tied between two languages are dropped. If there are no labels, all texts containing a letter are kept.
    Rows are classified independently, including those with a null or duplicate id.
    """
    return filter_by_language(docs, train_language_model(docs.filter(~held_out())))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of exact and near duplicates. Null and empty texts form one cluster.

    From this stage on, rows with a null id are dropped and ids are deduplicated, keeping the text that sorts last.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and recompute ``n_chars``.

    Keeps the occurrence with the lowest id and offset. Drops documents whose text is null, empty or fully removed.
    """
    deduplicated_df = deduplicate_substrings(docs).filter(col("text") != "")
    return deduplicated_df.withColumn("n_chars", length("text").cast("long"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, splitting only those that exceed the limit.

    Returns one row per chunk with its token ids. A null or empty text yields only the end token. Chunks of equal
    length are packed in id order.
    """
    return packing_plan(docs, with_ids=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_into_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result as Parquet under a new ``output_dir``.

    Returns the packed chunks. Their concatenated token ids are written to ``sequences``, one row per sequence.
    With ``resume``, ``output_dir`` must be from an interrupted run on the same input; completed stages are reused.
    """
    base_dir = output_dir or new_shared_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_parquet(
            spark, f"{base_dir}/{name}", partial(stage, spark, docs, sf_dir), resume
        )
    materialize_parquet(
        spark, f"{base_dir}/sequences", partial(assemble_sequences, docs), resume
    )
    return docs
