"""Detect each file's license from its own notice, falling back to its enclosing folders.

Passages and templates are sparse TF-IDF vectors stored as (term, weight) rows, so cosine similarity
is computed by joining on the term. A file without a notice inherits from the nearest license file,
found by joining each folder's ancestors to the folders that contain one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.paths import slash_count
from lakeferry.llm.documents import drop_null_ids, settle, sanitized_text
from lakeferry.llm.license_templates import TEMPLATES
from lakeferry.operators.skew import skew_safe_join
from lakeferry.sources.datasets import create_local_df

TERM = r"\p{L}++|[0-9]++(?:\.[0-9]++)*+"
LICENSE_FILE = r"(?i)(^|/)((un)?licen[cs]e|copying)(-[^/]*)?(\.(txt|md|rst|lesser))?$"
LEGAL_WORDS = ("licen", "copyright", "rights", "permission", "warrant", "public domain")
COMMENT_BLOCK = r"(?m)(?:^[ \t]*+(?:#|//|/\*|\*|--|;|%).*+\R?)++"
UNRECOGNISED = "NOASSERTION"


def _extract_terms(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(TERM), 0)


def _compute_idf(files: DataFrame, templates: DataFrame) -> DataFrame:
    """Compute the smoothed ``idf`` of each ``term`` across all files and templates."""
    texts = files.select("text").union(templates.select("text"))
    doc_terms = texts.select(
        F.explode(F.array_distinct(_extract_terms("text"))).alias("term")
    )
    idf = F.log((texts.count() + 1) / (F.count("*") + 1)) + 1
    return doc_terms.groupBy("term").agg(idf.alias("idf"))


def _extract_passages(files: DataFrame, legal_words: Sequence[str]) -> DataFrame:
    """Extract candidate license notices from anywhere in each file.

    Candidates are each line, paragraph and comment block containing a legal keyword, the
    concatenation of all such paragraphs, and the full text of license files.
    """

    def has_keyword(text: Column) -> Column:
        return reduce(
            or_, (text.contains(word.lower()) for word in legal_words), F.lit(False)
        )

    text = F.col("text")
    paragraphs = F.filter(F.split(text, r"\n[ \t\r]*+\n"), has_keyword)
    passages = F.concat(
        F.split(text, r"\R"),
        paragraphs,
        F.regexp_extract_all(text, F.lit(COMMENT_BLOCK), 0),
        F.array(F.array_join(paragraphs, "\n")),
    )
    full_text = F.when(F.col("is_license_file"), F.array(text)).otherwise(F.array())
    notices = F.explode(
        F.array_union(F.filter(passages, has_keyword), full_text)
    ).alias("text")
    candidates = files.filter(has_keyword(text) | F.col("is_license_file")).select(
        "doc_id", "path", notices
    )
    return candidates.withColumn("passage", F.unhex(F.md5("text")))


def _build_tfidf_vectors(texts: DataFrame, key: str, idf: DataFrame) -> DataFrame:
    """Compute the TF-IDF ``weight`` per ``key`` and ``term``, with each vector's L2 ``norm``."""
    counts = (
        texts.select(key, F.explode(_extract_terms("text")).alias("term"))
        .groupBy(key, "term")
        .count()
    )
    weight = ((1 + F.log("count")) * F.col("idf")).alias("weight")
    weights = settle(
        skew_safe_join(counts, idf, ["term"], "inner").select(key, "term", weight)
    )
    norms = weights.groupBy(key).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    return weights.join(norms, key)


def _match_templates(
    passages: DataFrame, templates: DataFrame, idf: DataFrame, threshold: float
) -> DataFrame:
    """Return the best template ``match`` per distinct ``passage`` that reaches ``threshold``."""
    template_vectors = _build_tfidf_vectors(templates, "template", idf).join(
        templates.drop("text"), "template"
    )
    template_vectors = template_vectors.withColumnsRenamed(
        {"weight": "known_weight", "norm": "known_norm"}
    )
    unique_passages = passages.select("passage", "text").distinct()
    product = (
        F.col("weight") / F.col("norm") * F.col("known_weight") / F.col("known_norm")
    )
    scores = (
        _build_tfidf_vectors(unique_passages, "passage", idf)
        .join(F.broadcast(template_vectors), "term")
        .groupBy("passage", "template", "license_id", "known_norm")
        .agg(F.round(F.sum(product), 6).alias("similarity"))
        .filter(F.col("similarity") >= threshold)
    )
    evidence = F.round(F.col("similarity") * F.col("known_norm"), 4).alias("evidence")
    best_match = F.max(F.struct("similarity", "license_id", evidence))
    return scores.groupBy("passage").agg(best_match.alias("match"))


def _find_nearest_license_files(files: DataFrame) -> DataFrame:
    """Find the ``nearest`` license file in each ``folder`` or its ancestors."""
    license_id = F.coalesce("own.license_id", F.lit(UNRECOGNISED)).alias("license_id")
    license_info = F.struct("own.evidence", license_id, "own.similarity", "path")
    folder_licenses = files.filter("is_license_file").groupBy(
        F.col("folder").alias("ancestor")
    )
    folder_licenses = folder_licenses.agg(F.max(license_info).alias("grant"))
    depths = F.sequence(F.lit(1), slash_count(F.col("folder")) + 1)
    segments = F.split("folder", "/")
    ancestor = F.explode(
        F.transform(depths, lambda n: F.array_join(F.slice(segments, 1, n), "/"))
    )
    folders = (
        files.select("folder").dropna().distinct().withColumn("ancestor", ancestor)
    )
    nearest = F.max_by("grant", F.length("ancestor")).alias("nearest")
    return (
        skew_safe_join(folders, folder_licenses, ["ancestor"], "inner")
        .groupBy("folder")
        .agg(nearest)
    )


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.7,
    legal_words: Sequence[str] = LEGAL_WORDS,
) -> DataFrame:
    """Detect the license and its source for each row of ``files`` (``doc_id``, ``path``, ``text``).

    Returns ``doc_id``, ``path``, ``license_id``, ``similarity``, ``stated_in`` (a path) and
    ``origin`` (``header``, ``license_file``, ``inherited`` or ``none``). ``templates`` holds
    (identifier, text) pairs, and a passage matches the closest one if their cosine similarity
    reaches ``threshold``. Among a file's passages or a folder's license files, matches are ranked
    by similarity times template norm, so a full notice outranks a brief mention. Ties go to the
    identifier and path that sort last.

    The full text of a license file is always compared. Other passages must contain one of
    ``legal_words``, so templates in another language need keywords in that language.

    An unmatched license file is reported as ``NOASSERTION`` and overrides those in parent folders.
    Null text has no notice, and a file with a null path cannot inherit a license. Duplicate rows
    get the same result, and rows with the same id and path share their best match.
    """
    spark = files.sparkSession
    absolute_path = F.regexp_replace(F.concat(F.lit("/"), "path"), "/+", "/")
    files = drop_null_ids(files).select(
        "doc_id",
        "path",
        F.lower(sanitized_text()).alias("text"),
        F.regexp_replace(absolute_path, r"/[^/]*\z", "").alias("folder"),
        F.coalesce(F.col("path").rlike(LICENSE_FILE), F.lit(False)).alias(
            "is_license_file"
        ),
    )
    rows = [
        {"template": i, "license_id": license_id, "text": text}
        for i, (license_id, text) in enumerate(templates)
    ]
    templates_df = create_local_df(
        spark, rows, "template int, license_id string, text string"
    )
    templates_df = templates_df.withColumn("text", F.lower(sanitized_text()))

    passages = settle(_extract_passages(files, legal_words))
    idf = settle(_compute_idf(files, templates_df))
    matches = _match_templates(passages, templates_df, idf, threshold)
    matched_passages = skew_safe_join(passages, matches, ["passage"], "inner")
    best_match = F.max(
        F.struct("match.evidence", "match.license_id", "match.similarity")
    )
    notices = matched_passages.groupBy("doc_id", "path").agg(best_match.alias("own"))
    files = settle(
        skew_safe_join(
            files.drop("text"), notices, ["doc_id", "path"], nulls_match=True
        )
    )

    declares_license = F.col("is_license_file") | F.col("own").isNotNull()
    origin = (
        F.when(F.col("is_license_file"), "license_file")
        .when(declares_license, "header")
        .when(F.col("nearest").isNotNull(), "inherited")
        .otherwise("none")
    )

    def resolve_field(declared_value: Column, field: str) -> Column:
        return F.when(declares_license, declared_value).otherwise(
            F.col("nearest")[field]
        )

    declared_id = F.coalesce("own.license_id", F.lit(UNRECOGNISED))
    return skew_safe_join(files, _find_nearest_license_files(files), ["folder"]).select(
        "doc_id",
        "path",
        resolve_field(declared_id, "license_id").alias("license_id"),
        resolve_field(F.col("own.similarity"), "similarity").alias("similarity"),
        resolve_field(F.col("path"), "path").alias("stated_in"),
        origin.alias("origin"),
    )
