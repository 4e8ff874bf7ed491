import math
import random
from collections import Counter

import pytest

from lakeferry.llm import blocks
from lakeferry.llm.backoff_lm import score_documents
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    make_empty_docs_df,
    get_executed_plan,
    generate_prose,
    split_words,
)


def count_reference_ngrams(text, order):
    words = tuple(split_words((text or "").lower()))
    ends = range(1, len(words) + 1)
    return Counter(
        words[end - n : end] for end in ends for n in range(min(order, end) + 1)
    )


def reference_score(text, get_count, order):
    def score_ngram(ngram):
        if get_count(ngram):
            return get_count(ngram) / get_count(ngram[:-1])
        return (
            0.4 * score_ngram(ngram[1:])
            if len(ngram) > 1
            else 1 / max(get_count(()), 1)
        )

    words = tuple(split_words((text or "").lower()))
    ngrams = [words[max(end - order, 0) : end] for end in range(1, len(words) + 1)]
    log_score = pytest.approx(sum(math.log10(score_ngram(ngram)) for ngram in ngrams))
    n_backed_off = sum(not get_count(ngram) for ngram in ngrams)
    return (
        len(words),
        n_backed_off,
        sum(not get_count(ngram[-1:]) for ngram in ngrams),
        log_score,
    )


def generate_small_vocab_texts(seed, n_texts):
    rng = random.Random(seed)
    return [
        " ".join(rng.choices("a a a A b c d É é f".split(), k=n))
        for n in range(n_texts)
    ]


@pytest.mark.parametrize("order", [1, 3, 5])
def test_scores_documents_with_leave_one_out_counts(spark, order):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_small_vocab_texts(order, 40),
        generate_prose(1, 50),
        generate_prose(1, 50),
    ]
    doc_counts = [count_reference_ngrams(text, order) for text in texts]
    total_counts = Counter()
    for counts in doc_counts:
        total_counts.update(counts)
    scores = collect_by_id(
        score_documents(make_docs_df(spark, texts), order=order, block_bytes=20_000)
    )
    assert {doc_id: row[1:5] for doc_id, row in scores.items()} == {
        i: reference_score(
            text, lambda ngram, i=i: total_counts[ngram] - doc_counts[i][ngram], order
        )
        for i, text in enumerate(texts)
    }
    assert scores[0].perplexity is None


@pytest.mark.parametrize("fan_out", [2, 3, 100])
def test_scores_against_separate_corpus_regardless_of_fan_out(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(blocks, "MAX_FAN_OUT", fan_out)
    texts = [None, "never seen", *generate_small_vocab_texts(1, 20)]
    corpus = generate_small_vocab_texts(2, 25)
    counts = sum((count_reference_ngrams(text, 3) for text in corpus), Counter())
    scores = collect_by_id(
        score_documents(make_docs_df(spark, texts), make_docs_df(spark, corpus))
    )
    assert {doc_id: row[1:5] for doc_id, row in scores.items()} == {
        i: reference_score(text, counts.__getitem__, 3) for i, text in enumerate(texts)
    }


def test_perplexity_matches_hand_computed_value(spark):
    (row,) = score_documents(
        make_docs_df(spark, ["a b c"]), make_docs_df(spark, ["a b d b c"])
    ).collect()
    assert row.perplexity == pytest.approx((1 / 5 * 1 * 0.4 / 2) ** (-1 / 3))


def test_duplicate_rows_are_counted_separately_and_shuffle_is_reused(spark):
    scores = score_documents(spark.createDataFrame([(1, "x y z")] * 2, DOCS_SCHEMA))
    assert [row.n_unknown for row in scores.collect()] == [0, 0]
    assert "ReusedExchange" in get_executed_plan(scores)


def test_handles_empty_tables_and_empty_texts(spark):
    assert score_documents(make_empty_docs_df(spark)).collect() == []
    assert [
        row.log_score
        for row in score_documents(make_docs_df(spark, [None, ""])).collect()
    ] == [0, 0]
    (row,) = score_documents(
        make_docs_df(spark, ["a b"]), make_empty_docs_df(spark)
    ).collect()
    assert row.n_unknown == 2
