import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lakeferry.llm import tokenizer
from lakeferry.llm.packing import pack_documents, compute_chunk_lengths, explode_chunks
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs_df,
    make_empty_docs_df,
    get_executed_plan,
    generate_prose,
)


def vocabulary(filename="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def reference_token_ids(texts):
    reference_tokenizer = Tokenizer.from_file(vocabulary())
    return [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizer, "REMEMBERED_BYTES", 30_000)
    fragments = [
        *"   \n\n\t\r\x0b\x1c\x85\xa0  　é漢😀a7.'",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    reference_tokenizer = Tokenizer.from_file(vocabulary(name))
    rng = random.Random(5)
    encoder = tokenizer.TextEncoder(reference_tokenizer.to_str())
    for n_texts in (1, 500, 500, 500, 500):
        texts = [
            "",
            *("".join(rng.choices(fragments, k=n % 30)) for n in range(n_texts)),
        ]
        token_ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])] == [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]


def test_chunks_reconstruct_documents_and_fill_sequences_contiguously(spark):
    texts = [*EDGE_CASE_TEXTS, *(generate_prose(n, 7 * n % 900) for n in range(400))]
    packed_df = pack_documents(make_docs_df(spark, texts), vocabulary(), end_id=1)
    assert "Exchange" not in get_executed_plan(packed_df)
    expected = reference_token_ids(texts)
    reconstructed = defaultdict(list)
    for chunk in explode_chunks(packed_df).orderBy("start").collect():
        assert chunk.start == len(reconstructed[chunk.doc_id])
        assert chunk.doc_tokens == len(expected[chunk.doc_id])
        reconstructed[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert reconstructed == dict(enumerate(expected))

    sequences = packed_df.collect()
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert sum(row.n_tokens for row in sequences) > 0.99 * 2048 * len(sequences)
    for row in sequences:
        lengths = [chunk.length for chunk in row.pieces]
        assert [chunk.offset for chunk in row.pieces] == np.cumsum(
            [0, *lengths[:-1]]
        ).tolist()
        assert sum(lengths) == row.n_tokens <= 2048
        if row.size_class:
            assert [2048 // length for length in lengths] == [
                row.size_class
            ] * row.size_class


def test_chunk_lengths_follow_size_class_boundaries():
    assert compute_chunk_lengths(4096 + 1500, 2048, 0) == [2048, 2048, 1024, 409, 66, 1]
    assert compute_chunk_lengths(1020, 2048, 0.01) == [1020]
    assert compute_chunk_lengths(2048 + 1025, 2048, 1) == [2048, 1025]


def test_packing_is_order_independent_and_preserves_duplicates(spark):
    rows = [(n % 20, generate_prose(n % 30, 40)) for n in range(40)]

    def pack_rows(rows):
        docs_df = spark.createDataFrame(rows, DOCS_SCHEMA).coalesce(1)
        return explode_chunks(
            pack_documents(docs_df, vocabulary(), 1, capacity=256)
        ).collect()

    assert pack_rows(rows) == pack_rows(rows[::-1])
    assert sum(chunk.start == 0 for chunk in pack_rows(rows)) == 40


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(make_empty_docs_df(spark), vocabulary(), 1).collect() == []
