"""A supervised text classifier on averaged subword embeddings (Joulin et al., 2017).

A text's features are its word unigrams, word bigrams and per-word character n-grams, hashed into
a fixed number of buckets. Their embeddings are averaged and fed to a softmax layer, and both are
learned by stochastic gradient descent in NumPy. Training uses a bounded sample; scoring streams
over all documents without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.arrays import (
    EncodedWords,
    extend,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    slice_texts,
)
from lakeferry.llm.documents import select_texts

SLICE_BYTES = 1 << 20
DOUBLED_WORD = 0
# Zero vectors included in every average as smoothing, so very short texts stay near the prior.
BLANK_FEATURES = 200


@dataclass(frozen=True)
class ClassifierConfig:
    """Model and training hyperparameters. ``buckets`` times ``dimensions`` bounds the model size.

    The training sample has at most ``max_examples`` labelled documents, and is truncated after the
    document that takes the cumulative text size past ``max_bytes``.
    """

    classes: int = 2
    buckets: int = 1 << 17
    dimensions: int = 16
    shortest_ngram: int = 3
    longest_ngram: int = 5
    steps: int = 15_000
    learning_rate: float = 0.3
    max_examples: int = 4_000
    max_bytes: int = 12 << 20
    seed: int = 0


class Features(NamedTuple):
    """Hashed feature buckets for a batch of texts.

    ``subwords`` holds the character n-gram buckets of each distinct word, with per-word counts in
    ``n_subwords``. ``whole_words`` holds two buckets per occurrence: the unigram, and the bigram
    with the previous word. All bigrams of identical words share a bucket, so what the model learns
    about word repetition generalizes to unseen words.
    """

    words: EncodedWords
    subwords: np.ndarray
    n_subwords: np.ndarray
    whole_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, settings: ClassifierConfig) -> Features:
        """Extract features, with ``<`` and ``>`` as word boundary markers."""

        def to_buckets(hashes: np.ndarray) -> np.ndarray:
            return ((hashes >> 32) * np.uint64(settings.buckets) >> 32).astype(np.int32)

        words = EncodedWords.split(texts)
        lengths = (
            np.fromiter(map(len, words.vocabulary), np.int64, len(words.vocabulary)) + 2
        )
        delimited = f"<{'><'.join(words.vocabulary)}>".encode("utf-32-le")
        hashes = characters = np.frombuffer(delimited, "<u4")[: lengths.sum()].astype(
            np.uint64
        )
        remaining_chars = np.repeat(np.cumsum(lengths), lengths) - np.arange(
            len(characters)
        )
        sizes = np.arange(settings.shortest_ngram, settings.longest_ngram + 1)
        ngrams = np.empty((len(characters), len(sizes)), np.int32)
        for size in range(1, settings.longest_ngram + 1):
            hashes = extend(hashes, np.roll(characters, 1 - size))
            if size >= settings.shortest_ngram:
                ngrams[:, size - settings.shortest_ngram] = to_buckets(hashes)
        n_subwords = np.maximum(lengths[:, None] - sizes + 1, 0).sum(axis=1)
        unigrams, bigrams = words.ngram_hashes(2)
        bigrams[~run_start_mask(words.indices, words.owners)] = DOUBLED_WORD
        whole_words = np.stack([to_buckets(unigrams), to_buckets(bigrams)])
        return cls(
            words, ngrams[remaining_chars[:, None] >= sizes], n_subwords, whole_words
        )

    def bags(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct buckets and their smoothed relative frequencies."""
        subword_offsets = lengths_to_offsets(self.n_subwords)
        for start, stop in pairwise(lengths_to_offsets(self.words.counts)):
            word_ids = self.words.indices[start:stop]
            subwords = self.subwords[
                concat_ranges(subword_offsets[word_ids], self.n_subwords[word_ids])
            ]
            features = np.concatenate([subwords, *self.whole_words[:, start:stop]])
            buckets, counts = np.unique(features, return_counts=True)
            yield buckets, (counts / (len(features) + BLANK_FEATURES)).astype(
                np.float32
            )

    def average(self, values: np.ndarray) -> np.ndarray:
        """Return the smoothed mean of the per-bucket ``values`` over each text's features."""
        words = self.words
        n_texts = len(self.words.counts)
        word_ids = np.repeat(np.arange(len(self.n_subwords)), self.n_subwords)
        subword_sums = np.bincount(
            word_ids, values[self.subwords], len(self.n_subwords)
        )
        sums = subword_sums[words.indices] + values[self.whole_words].sum(axis=0)
        counts = self.n_subwords[words.indices] + len(self.whole_words)
        n_features = np.bincount(words.owners, counts, n_texts)
        return np.bincount(words.owners, sums, n_texts) / (n_features + BLANK_FEATURES)


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class SubwordModel:
    """An embedding per bucket, and the weights and biases of the softmax layer."""

    settings: ClassifierConfig
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray


def fit(
    examples: Sequence[tuple[np.ndarray, np.ndarray, int]], settings: ClassifierConfig
) -> SubwordModel:
    """Fit a model on labelled bags of features using SGD with linear learning rate decay.

    Each embedding update is divided by the bag's squared norm, so the averaged embedding moves
    equally far for long and short texts.
    """
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((settings.buckets, settings.dimensions), np.float32)
    shape = (settings.dimensions, settings.classes)
    weights = rng.normal(0, settings.dimensions**-0.5, shape).astype(np.float32)
    biases = np.zeros(settings.classes, np.float32)
    example_indices = (
        rng.integers(len(examples), size=settings.steps) if examples else []
    )
    for step, index in enumerate(example_indices):
        buckets, freqs, label = examples[index]
        vectors = embeddings.take(buckets, axis=0)
        hidden = freqs @ vectors
        error = _softmax(hidden @ weights + biases)
        error[label] -= 1
        error *= settings.learning_rate * (1 - step / settings.steps)
        if len(buckets):
            embeddings[buckets] = vectors - np.outer(
                freqs / (freqs @ freqs), weights @ error
            )
        weights -= np.outer(hidden / (1 + hidden @ hidden), error)
        biases -= error
    return SubwordModel(settings, embeddings, weights, biases)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, settings: ClassifierConfig
) -> DataFrame:
    """Return the ``text`` and ``label`` of a deterministic sample, selected by ``doc_id`` hash."""
    label = F.col("label").cast("int")
    valid_labels = labels.filter(label.between(0, settings.classes - 1))
    valid_labels = valid_labels.groupBy("doc_id").agg(F.min(label).alias("label"))
    texts = select_texts(docs)
    sizes = texts.groupBy("doc_id").agg(F.max(F.octet_length("text")).alias("size"))
    selected = valid_labels.join(sizes, "doc_id").orderBy(
        F.xxhash64("doc_id", F.lit(settings.seed))
    )
    selected = selected.limit(settings.max_examples).toArrow()
    selected = selected.filter(
        lengths_to_offsets(selected["size"].to_numpy())[:-1] < settings.max_bytes
    )
    sample = texts.join(
        F.broadcast(docs.sparkSession.createDataFrame(selected)), "doc_id"
    )
    return sample.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def train_classifier(
    docs: DataFrame, labels: DataFrame, settings: ClassifierConfig = ClassifierConfig()
) -> SubwordModel:
    """Train a model in a single task on a bounded sample of the labelled documents.

    ``labels`` has ``doc_id`` and ``label``, a zero-based class index; out-of-range and null labels
    are ignored. Duplicate ids are deduplicated to their minimum label and minimum text. The result
    does not depend on row order. With no examples, the model predicts a uniform distribution.
    """

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            for row_slice in slice_texts(batch["text"], SLICE_BYTES):
                bags = Features.of(batch["text"][row_slice], settings).bags()
                examples += [
                    (*bag, label)
                    for bag, label in zip(bags, batch["label"][row_slice].to_pylist())
                ]
        model = fit(examples, settings)
        serialized = [
            param.tobytes() for param in (model.embeddings, model.weights, model.biases)
        ]
        yield pa.record_batch({"part": serialized})

    sample = (
        _sample_training_data(docs, labels, settings)
        .repartition(1)
        .sortWithinPartitions("doc_id")
    )
    param_rows = sample.mapInArrow(train_partition, "part binary").collect()
    if not param_rows:
        return fit([], settings)
    embeddings, weights, biases = (
        np.frombuffer(row.part, np.float32) for row in param_rows
    )
    dimensions = settings.dimensions
    return SubwordModel(
        settings,
        embeddings.reshape(-1, dimensions),
        weights.reshape(dimensions, -1),
        biases,
    )


def classify(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Return ``doc_id`` and class ``probabilities`` for each row, based only on that row's text.

    A null or empty text has no features, so its probabilities come from the biases alone.
    """
    # Averaging and the output layer are both linear, so each bucket's contribution to the logits
    # can be precomputed. Only the margins relative to the first class matter.
    margins = (model.weights[:, 1:] - model.weights[:, :1]).T @ model.embeddings.T
    settings, biases = model.settings, model.biases

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_texts(batch["text"], SLICE_BYTES):
                doc_ids = batch["doc_id"][row_slice]
                features = Features.of(batch["text"][row_slice], settings)
                logits = np.column_stack(
                    [np.zeros(len(doc_ids)), *map(features.average, margins)]
                )
                lengths = np.full(len(doc_ids), settings.classes)
                probabilities = to_list_array(
                    _softmax(logits + biases).ravel(), lengths
                )
                yield pa.record_batch(
                    {"doc_id": doc_ids, "probabilities": probabilities}
                )

    return select_texts(docs).mapInArrow(
        score_partition, "doc_id long, probabilities array<double>"
    )
