"""Turn raw documents into packed training sequences in five stages, each materialized as Parquet.

Every stage takes a session, the output of the previous stage, and the dataset directory. All but
the last preserve the input columns. Rows without ``doc_id`` are dropped, null text is treated as
empty, nulls in other columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.llm.decontamination import drop_contaminated, find_contamination
from lakeferry.llm.documents import settle
from lakeferry.llm.jaccard_join import jaccard_join, keep_one_per_component
from lakeferry.llm.quality_rules import filter_passing, plan_cascade
from lakeferry.llm.queries import build_training_chunks
from lakeferry.llm.secret_scan import (
    build_labelled_samples,
    redact_secrets,
    train_randomness_model,
)
from lakeferry.sources.datasets import load


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including all empty documents."""
    return filter_passing(docs, plan_cascade(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster and deduplicate repeated rows."""
    return keep_one_per_component(docs, jaccard_join(docs).members)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    return drop_contaminated(
        docs, find_contamination(docs, load(spark, sf_dir, "benchmark"))
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars`` if present, keeping every document."""
    masked = redact_secrets(docs, train_randomness_model(build_labelled_samples(docs)))
    updated_columns = (
        {"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return masked.withColumns(updated_columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a sequence."""
    return build_training_chunks(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("harmonic_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each in the shared folder."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs
