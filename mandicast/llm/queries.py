"""Corpus operators configured with production settings, each run on the full tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from mandicast.llm.chunk_dedup import remove_repeated_chunks
from mandicast.llm.collocations import mine_collocations
from mandicast.llm.decontamination import find_contamination
from mandicast.llm.frames import new_shared_path
from mandicast.llm.hard_negatives import mine_hard_negatives
from mandicast.llm.jaccard_join import find_jaccard_components
from mandicast.llm.knn_join import quantize, find_top_inner_products
from mandicast.llm.language import identify_languages, train_language_model
from mandicast.llm.near_dedup import cluster_near_duplicates
from mandicast.llm.packing import pack_best_fit, tokenize_and_split
from mandicast.llm.sharding import assign_shards, build_balanced_tree, shard_for_key
from mandicast.llm.spans import covered_bytes
from mandicast.llm.suffix_dedup import remove_repeated_substrings
from mandicast.llm.token_store import read_documents, write_token_store
from mandicast.llm.tokens import get_tokenizer_path
from mandicast.llm.toxicity import train_toxicity_model, score_toxicity

NUM_NEIGHBOURS = 5
QUERY_STRIDE = 50
VECTOR_SCALE = 256
PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0
STORE_TOKENIZER = "word_bpe_49k.json"
STORE_END_ID = 2
NUM_SHARDS = 24
# Bytes added to each document's size in a shard to account for its ID.
ID_BYTES = 8


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``embeddings``, ``benchmark`` or ``labels`` table."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def held_out() -> Column:
    """Return a boolean column marking the 20% of documents held out from model training."""
    return (crc32(col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of repeated 200-byte substrings and return per-document counts and a result digest."""
    deduped_df = remove_repeated_substrings(
        _read_texts(spark, data_dir), keep_first=False, whole_characters=False
    )
    return deduped_df.select(
        "doc_id", *_removal_counts(), sha2("kept", 256).alias("kept_sha256")
    )


def chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate content-defined chunks across the corpus, keeping the first occurrence of each."""
    deduped_df = remove_repeated_chunks(_read_texts(spark, data_dir))
    return deduped_df.select(
        "doc_id", *_removal_counts(), "n_shared", col("kept").alias("text")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions_df = identify_languages(
        docs.select("doc_id", "text"), train_language_model(docs.filter(~held_out()))
    )
    return predictions_df.select("doc_id", held_out(), "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words overlapping benchmark passages and a digest of the matched item IDs."""
    contamination_df = find_contamination(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    n_items = size("item_ids").cast("long").alias("n_items")
    digest = sha2(array_join("item_ids", ","), 256).alias("items_sha256")
    return contamination_df.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


def hash_tree_shards(
    spark: SparkSession, data_dir: str, num_shards: int = NUM_SHARDS
) -> DataFrame:
    """Assign each document a shard and slot by ID, and compute its shard after scaling out by one shard."""
    checksum = coalesce(crc32("text"), lit(0)).alias("text_crc32")
    docs = _read_texts(spark, data_dir).select(
        "doc_id", (_text_bytes() + ID_BYTES).alias("size"), checksum
    )
    sharded_df = assign_shards(
        docs.withColumn("law", lit("key")), build_balanced_tree(num_shards)
    )
    return sharded_df.withColumn(
        "grown_shard", shard_for_key("doc_id", build_balanced_tree(num_shards + 1))
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by quantized inner product, excluding self-matches."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize("embedding", VECTOR_SCALE).alias("vector")
    )
    return find_top_inner_products(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors, NUM_NEIGHBOURS
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, labelling each cluster with its minimum document ID."""
    return cluster_near_duplicates(_read_texts(spark, data_dir))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and the minimum ID in its connected component (Jaccard >= 0.8)."""
    return find_jaccard_components(_read_texts(spark, data_dir))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2000 collocations of two to four words that occur at least 30 times."""
    return mine_collocations(read_corpus_table(spark, data_dir, "documents"))


def embedding_triplets(embeddings: DataFrame) -> DataFrame:
    """Quantize labelled embeddings and, for every 50th, mine five positives with three hard negatives each."""
    vectors = embeddings.select(
        "vec_id", "label", quantize("embedding", VECTOR_SCALE).alias("vector")
    )
    return mine_hard_negatives(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the training split's labels."""
    texts = _read_texts(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    scored_df = score_toxicity(
        texts, train_toxicity_model(texts, labels.filter(~held_out()))
    )
    return scored_df.select(
        "doc_id",
        held_out(),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the plan for packing all document pieces into 2048-token sequences."""
    return packing_plan(_read_texts(spark, data_dir), tokenizer_dir)


def packing_plan(
    docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Return one row per piece of ``docs`` with its token ID checksum, sequence and offset.

    ``with_ids`` also includes the token ``ids``. They are several times larger than the stored text, so they are
    recomputed rather than carried through packing.
    """
    pieces = tokenize_and_split(
        docs, get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), PACKING_END_ID
    )
    plan = pack_best_fit(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))
    return (
        plan.join(
            pieces.select("doc_id", "piece", "ids").hint("merge"), ["doc_id", "piece"]
        )
        if with_ids
        else plan
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then read back each one's offset, token count and checksum."""
    store_dir = output_dir or new_shared_path(spark, "tokens")
    write_token_store(
        _read_texts(spark, data_dir),
        store_dir,
        get_tokenizer_path(STORE_TOKENIZER, tokenizer_dir),
        STORE_END_ID,
    )
    stored_df = read_documents(spark, store_dir)
    return stored_df.selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) DIV 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _text_bytes() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("long")


def _removal_counts() -> list[Column]:
    n_spans = size("spans").cast("long").alias("n_spans")
    return [
        _text_bytes().alias("n_bytes"),
        covered_bytes("spans").alias("n_removed"),
        n_spans,
    ]
