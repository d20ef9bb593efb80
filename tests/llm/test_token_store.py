import json
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mandicast.llm import queries
from mandicast.llm.dac import TokenFile, serialize_token_file
from mandicast.llm.token_store import read_documents, read_tokens, write_token_store
from mandicast.llm.tokens import Encoder, get_tokenizer_path
from tests.llm.support import (
    corpus,
    make_random_text,
    read_sample_texts,
    add_conflicting_columns,
)

FRAGMENTS = [
    *"aZéßÿ×Σİ日🙂7.,!*'<|\n\t\r\x00\x1c\x85\xa0́  　",
    *(
        " ",
        " ",
        "  ",
        "'s",
        "'ll",
        "word",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]


@cache
def tokenizer_and_encoder(name, prefix_space=False):
    definition = json.loads(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))
    if prefix_space:
        definition["pre_tokenizer"]["add_prefix_space"] = True
    return Tokenizer.from_str(json.dumps(definition)), Encoder(json.dumps(definition))


def encode_text(text):
    return [
        *tokenizer_and_encoder(queries.STORE_TOKENIZER)[0]
        .encode(text or "", add_special_tokens=False)
        .ids,
        2,
    ]


class ByteCountingReader:
    def __init__(self, content):
        self.content, self.bytes_read = content, 0

    def read_at(self, size, offset):
        self.bytes_read += size
        return self.content[offset : offset + size]


@pytest.mark.parametrize(
    "name, prefix_space",
    [
        (queries.STORE_TOKENIZER, False),
        (queries.PACKING_TOKENIZER, False),
        (queries.PACKING_TOKENIZER, True),
    ],
)
@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
        | st.text(),
        max_size=5,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(name, prefix_space, texts):
    tokenizer, encoder = tokenizer_and_encoder(name, prefix_space)
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), 2)
    assert encoder.by_word != prefix_space
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


@pytest.mark.parametrize("distinct", [1, 256, 257, 5000, 80_000])
def test_token_file_supports_random_access(distinct):
    rng = np.random.default_rng(distinct)
    ids = (
        rng.permutation(
            np.append(np.arange(distinct), rng.zipf(1.3, 20_001) % distinct)
        ).astype(np.uint32)
        * 3
    )
    reader = ByteCountingReader(
        serialize_token_file(ids, np.array([7]), np.array([0, len(ids)]))
    )
    token_file = TokenFile(reader)
    assert (token_file.tokens() == ids).all()
    for position in [
        0,
        511,
        512,
        len(ids) - 1,
        *rng.integers(0, len(ids), 2000).tolist(),
    ]:
        reader.bytes_read = 0
        assert token_file.token(position) == ids[position] and reader.bytes_read < 256
    with pytest.raises(IndexError):
        token_file.token(len(ids))


def test_edge_case_documents_round_trip(spark, tmp_path):
    store_dir = tmp_path / "token store"
    tokenizer_path = get_tokenizer_path(queries.STORE_TOKENIZER)
    texts = {
        -5: "Hello <|endoftext|> 日本",
        0: None,
        3: "",
        4: make_random_text(1, 50_000),
        2**40: "last",
    }
    docs = add_conflicting_columns(
        corpus(spark, [*reversed(texts.items()), (3, ""), (None, "x")])
    )
    write_token_store(docs, str(store_dir), tokenizer_path, 2, file_tokens=1)
    # Simulate the truncated file that a task leaves behind when its executor is lost.
    (store_dir / "files" / "0-lost.dac").write_bytes(b"TOKDAC01 cut off")

    encoded_docs = [encode_text(text) for text in texts.values()]
    expected = zip(
        texts,
        accumulate(map(len, encoded_docs), initial=0),
        (np.array(ids, "<u4").tobytes() for ids in encoded_docs),
    )
    assert sorted(read_documents(spark, str(store_dir)).collect()) == list(expected)
    stream = sum(encoded_docs, [])
    positions = [*range(0, len(stream), 997), len(stream) - 1]
    positions_df = spark.createDataFrame(
        [(position,) for position in [*positions, -1, len(stream), None]],
        "position long",
    )
    assert sorted(read_tokens(positions_df, str(store_dir)).collect()) == [
        (position, stream[position]) for position in positions
    ]
    with pytest.raises(FileExistsError):
        write_token_store(docs, str(store_dir), tokenizer_path, 2)


def test_empty_input_writes_empty_store(spark, output_dir):
    assert (
        write_token_store(
            corpus(spark, []),
            output_dir,
            get_tokenizer_path(queries.STORE_TOKENIZER),
            2,
        ).collect()
        == []
    )
    assert read_documents(spark, output_dir).collect() == []


def test_query_on_sample_data_writes_multiple_compressed_files(
    spark, sample_dir, output_dir
):
    encoded_docs = {
        doc_id: encode_text(text)
        for doc_id, text in read_sample_texts(sample_dir).items()
    }
    offsets = list(accumulate(map(len, encoded_docs.values()), initial=0))
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, ids), start in zip(encoded_docs.items(), offsets)
    ]
    assert (
        sorted(queries.token_files(spark, sample_dir, output_dir).collect()) == expected
    )
    sizes = [file.stat().st_size for file in Path(output_dir).glob("files/*.dac")]
    assert len(sizes) > 1 and sum(sizes) < 1.6 * offsets[-1]
