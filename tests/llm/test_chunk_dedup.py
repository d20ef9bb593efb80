from collections import Counter
from itertools import groupby, pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from mandicast.llm import queries
from mandicast.llm.chunk_dedup import (
    GEAR_TABLE,
    MAX_BYTES,
    MIN_BYTES,
    find_chunk_boundaries,
    compute_gear_hashes,
    remove_repeated_chunks,
)
from tests.llm.support import (
    assert_column_conflicts_resolved,
    collect_by_id,
    corpus,
    make_random_text,
    read_sample_texts,
    add_conflicting_columns,
)


def split_into_chunks(text):
    content = text.encode()
    return [
        content[start:end]
        for start, end in pairwise(
            find_chunk_boundaries(
                np.frombuffer(content, np.uint8), MIN_BYTES, MAX_BYTES
            )
        )
    ]


def compute_rolling_hashes(content):
    hashes = [0]
    for byte in content:
        hashes.append((2 * hashes[-1] + int(GEAR_TABLE[byte])) % 2**16)
    return hashes[1:]


def brute_force_chunk_dedup(texts, least=100):
    """Return (deduplicated text, shared byte count) for each text.

    Runs of previously seen chunks are removed, and runs of chunks that occur more than once count as shared.
    Both apply only to runs of `least` bytes or more.
    """

    def iter_runs(doc_chunks, flags):
        for flag, run in groupby(zip(doc_chunks, flags), key=lambda pair: pair[1]):
            content = b"".join(chunk for chunk, _ in run)
            yield content, flag and len(content) >= least

    chunks = [split_into_chunks(text or "") for text in texts]
    counts = Counter(chunk for doc_chunks in chunks for chunk in doc_chunks)
    seen = set()
    results = []
    for text, doc_chunks in zip(texts, chunks):
        is_duplicate = [chunk in seen or bool(seen.add(chunk)) for chunk in doc_chunks]
        deduplicated = b"".join(
            content
            for content, is_removed in iter_runs(doc_chunks, is_duplicate)
            if not is_removed
        )
        shared_bytes = sum(
            len(content)
            for content, is_shared in iter_runs(
                doc_chunks, [counts[chunk] > 1 for chunk in doc_chunks]
            )
            if is_shared
        )
        results.append((text and deduplicated.decode(), shared_bytes))
    return results


def test_boundaries_are_the_local_minima_of_the_rolling_hash():
    content = make_random_text(1, 25_000).encode()
    radius = MIN_BYTES - 1
    data = np.frombuffer(content, np.uint8)
    hashes = compute_rolling_hashes(content)
    assert compute_gear_hashes(data).tolist() == hashes
    candidates = range(MIN_BYTES, len(content) - radius)
    minima = [
        i
        for i in candidates
        if hashes[i] < min(hashes[i - radius : i] + hashes[i + 1 : i + radius + 1])
    ]
    assert find_chunk_boundaries(data, MIN_BYTES, 10**6).tolist() == [
        0,
        *minima,
        len(content),
    ]


@settings(deadline=None)
@given(
    st.text("aé日🙂 ", min_size=MIN_BYTES, max_size=400),
    st.sampled_from(["", "a", "日", "🙂"]),
    st.integers(0, 900),
)
def test_chunks_respect_utf8_boundaries_and_size_limits(prefix, char, repeats):
    chunks = split_into_chunks(prefix + char * repeats)
    assert "".join(chunk.decode() for chunk in chunks) == prefix + char * repeats
    assert all(MIN_BYTES <= len(chunk) <= MAX_BYTES for chunk in chunks)


def test_insertion_changes_only_nearby_chunks():
    text = make_random_text(1, 2000)
    assert (
        len(
            set(split_into_chunks(text))
            - set(split_into_chunks(f"{text[:500]}inserted{text[500:]}"))
        )
        <= 4
    )


def test_removes_duplicate_passages_and_preserves_clean_texts(spark):
    clean_texts = [
        f"{make_random_text(i, 40)} {make_random_text(1000 + i, 51)} {make_random_text(2000 + i, 40)}"
        for i in range(100)
    ]
    overlapping_texts = [
        f"{make_random_text(3000 + i, 30)} {make_random_text(1000 + i, 51)} {make_random_text(4000 + i, 9)}"
        for i in range(100)
    ]
    edge_cases = [
        None,
        "",
        "short",
        "short",
        "z" * 5000,
        make_random_text(5, 70, "äö日本"),
        make_random_text(5, 70, "äö日本"),
        make_random_text(6000, 200_000) + clean_texts[0],
    ]
    texts = clean_texts + overlapping_texts + edge_cases
    rows_by_id = collect_by_id(remove_repeated_chunks(corpus(spark, texts)))
    assert [
        (rows_by_id[i].kept, rows_by_id[i].n_shared) for i in range(len(texts))
    ] == brute_force_chunk_dedup(texts)
    assert [bool(rows_by_id[i].spans) for i in range(200)] == [False] * 100 + [
        True
    ] * 100


def test_short_shared_line_is_kept_unless_min_run_bytes_is_zero(spark):
    texts = [
        f"{make_random_text(1, 14)}\n{make_random_text(seed, 40)}" for seed in (2, 3)
    ]
    assert (
        collect_by_id(remove_repeated_chunks(corpus(spark, texts)))[1].kept == texts[1]
    )
    strict_row = collect_by_id(
        remove_repeated_chunks(corpus(spark, texts), min_run_bytes=0)
    )[1]
    assert (
        strict_row.spans
        and (strict_row.kept, strict_row.n_shared)
        == brute_force_chunk_dedup(texts, 0)[1]
    )


def test_handles_null_and_duplicate_ids_extra_columns_and_empty_input(spark):
    docs = corpus(
        spark,
        [
            (None, make_random_text(1, 60)),
            (1, make_random_text(1, 60)),
            (1, make_random_text(1, 60)),
            (2, make_random_text(1, 60)),
        ],
    )
    result_df = remove_repeated_chunks(add_conflicting_columns(docs))
    assert {doc_id: row.kept for doc_id, row in collect_by_id(result_df).items()} == {
        1: make_random_text(1, 60),
        2: "",
    }
    assert_column_conflicts_resolved(result_df, {"spans", "kept", "n_shared"})
    assert remove_repeated_chunks(corpus(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = read_sample_texts(sample_dir)
    rows_by_id = collect_by_id(queries.chunk_dedup(spark, sample_dir))
    assert [
        (rows_by_id[doc_id].text, rows_by_id[doc_id].n_shared) for doc_id in texts
    ] == brute_force_chunk_dedup(list(texts.values()))
    assert all(
        row.n_bytes - row.n_removed == len(row.text.encode())
        for row in rows_by_id.values()
    )
