"""Shared DataFrame helpers for the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return docs.filter(F.col("doc_id").isNotNull())


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text``, dropping rows with a null id."""
    return drop_null_ids(docs).select(
        F.col("doc_id").cast("long"), sanitized_text().alias("text")
    )


def sample_rows(df: DataFrame, sample_size: int) -> DataFrame:
    """Return a reproducible random sample of about ``sample_size`` rows across all partitions."""
    return df.sample(fraction=sample_size / max(df.count(), sample_size), seed=0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda or filter reuses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and delete its upstream shuffle files.

    Spark otherwise keeps shuffle files until garbage collection runs, so disk usage would
    accumulate across the steps of a job.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
