"""Queries that run the corpus operators, given a Spark session and a directory of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.llm.backoff_lm import score_documents
from lakeferry.llm.decontamination import find_contamination
from lakeferry.llm.jaccard_join import jaccard_join
from lakeferry.llm.packing import pack_documents, explode_chunks
from lakeferry.llm.quality_classifier import classify, train_classifier
from lakeferry.llm.quality_rules import BASE_RULES, apply_cascade, plan_cascade
from lakeferry.llm.secret_scan import (
    SECRET_PATTERNS,
    build_labelled_samples,
    scan_secrets,
    train_randomness_model,
)
from lakeferry.llm.substring_dedup import remove_repeats
from lakeferry.sources.datasets import load, load_datasets

TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 2048
FOLDS = 5
MIN_GOOD_SCORE = 0.3


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per secret pattern, a hash of those spans, and all spans."""
    docs = load(spark, data_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return scan_secrets(
        docs, train_randomness_model(build_labelled_samples(docs))
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate byte and span counts, and a hash of the remaining bytes."""
    return remove_repeats(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def build_training_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``docs`` for training and return each chunk's position, token ids and their checksum.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    chunks = explode_chunks(
        pack_documents(docs, tokenizer_file, END_OF_DOCUMENT, SEQUENCE_TOKENS)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def harmonic_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed sequences."""
    return build_training_chunks(load(spark, data_dir, "documents")).drop("ids")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality. Training holds out one fold."""
    docs, labels = load_datasets(spark, data_dir, "documents", "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
    train_labels = labels.filter(~held_out).select(
        "doc_id", F.col("quality").alias("label")
    )
    score = F.col("probabilities")[1]
    return classify(docs, train_classifier(docs, train_labels)).select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= MIN_GOOD_SCORE).cast("int").alias("predicted"),
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and its connected component of near duplicates."""
    return jaccard_join(load(spark, data_dir, "documents")).members


def backoff_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document under a trigram model of all other documents."""
    return score_documents(load(spark, data_dir, "documents"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, one row per document and item."""
    return find_contamination(*load_datasets(spark, data_dir, "documents", "benchmark"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it fails a base rule, and whether it is kept."""
    docs = load(spark, data_dir, "documents")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    signals = {name: F.col(name) for name in count_cols}
    base_failed = F.greatest(*(rule.rejects(signals) for rule in BASE_RULES))
    verdicts = apply_cascade(docs, plan_cascade(docs), report=count_cols)
    return verdicts.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept"
    )
