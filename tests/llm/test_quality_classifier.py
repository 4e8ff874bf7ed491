from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from lakeferry.llm import quality_classifier
from lakeferry.llm.quality_classifier import (
    Features,
    ClassifierConfig,
    classify,
    train_classifier,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    make_empty_docs_df,
    get_executed_plan,
    generate_prose,
)

LABELS_SCHEMA = "doc_id long, label int"
SETTINGS = ClassifierConfig(classes=3, steps=3000)


def text_of_class(number):
    """Generate text for class ``number % 3``.

    Classes differ only in the suffix of some words, and whole words rarely repeat.
    """
    suffix = ("", "zzq", "!!")[number % 3]
    words = generate_prose(number, 30 + number % 50).split(" ")
    return " ".join(
        f"{word}{number}{suffix * (i % 3 == 0)}" for i, word in enumerate(words)
    )


def test_classifies_held_out_documents_by_subword_features(spark):
    texts = [*map(text_of_class, range(300)), *EDGE_CASE_TEXTS]
    train_labels = [(n, n % 3) for n in range(150)] + [
        (0, 2),
        (1, None),
        (2, 7),
        (None, 1),
        (9999, 0),
    ]
    docs_df = make_docs_df(spark, texts)
    labels_df = spark.createDataFrame([*train_labels, (300, 0)], LABELS_SCHEMA)
    model = train_classifier(docs_df, labels_df, SETTINGS)
    scored_df = classify(docs_df, model)
    probabilities = {
        doc_id: np.array(row.probabilities)
        for doc_id, row in collect_by_id(scored_df).items()
    }
    assert sum(probabilities[n].argmax() == n % 3 for n in range(150, 300)) >= 147
    assert [probabilities[n].sum() for n in range(len(texts))] == pytest.approx(
        [1] * len(texts)
    )
    assert probabilities[300].tolist() == probabilities[301].tolist()
    assert "Exchange" not in get_executed_plan(scored_df)

    retrained_model = train_classifier(
        docs_df.union(docs_df).repartition(5), labels_df.union(labels_df), SETTINGS
    )
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


def test_scoring_averages_same_features_as_training():
    texts = pa.array(["abcd é😀", "", "a a", generate_prose(1, 200)])
    features = Features.of(texts, SETTINGS)
    weights = np.random.default_rng(0).normal(size=SETTINGS.buckets)
    feature_bags = list(features.bags())
    assert features.average(weights) == pytest.approx(
        [weights[buckets] @ freqs for buckets, freqs in feature_bags], abs=1e-6
    )
    # "<abcd>" has 4 + 3 + 2 character n-grams and "<é😀>" has 2 + 1, plus two word unigrams and one bigram.
    assert [len(buckets) for buckets, _ in feature_bags[:2]] == [15, 0]
    single_doc_average = Features.of(texts[3:], SETTINGS).average(weights)
    assert single_doc_average[0] == pytest.approx(features.average(weights)[3])


def test_training_sample_respects_row_and_byte_limits(spark):
    docs_df = make_docs_df(spark, ["x" * 100] * 50)
    labels_df = spark.createDataFrame([(n, n % 2) for n in range(50)], LABELS_SCHEMA)
    for overrides, expected_count in (
        ({"max_examples": 7}, 7),
        ({"max_bytes": 250}, 3),
        ({}, 50),
    ):
        config = replace(SETTINGS, **overrides)
        assert (
            quality_classifier._sample_training_data(docs_df, labels_df, config).count()
            == expected_count
        )


def test_empty_training_set_yields_uniform_probabilities(spark):
    model = train_classifier(
        make_empty_docs_df(spark), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert classify(make_empty_docs_df(spark), model).collect() == []
    docs_df = make_docs_df(spark, [None, "text"])
    scored_rows = classify(docs_df.union(docs_df), model).collect()
    assert [row.probabilities for row in scored_rows] == [[0.5] * 2] * 4
