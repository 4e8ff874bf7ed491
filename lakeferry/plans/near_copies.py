"""Find tables with near-duplicate schemas, such as backups, which may not need migrating.

This is an exact set-similarity join that uses prefix filtering to avoid a cross join. Tables with
identical columns are deduplicated to one schema. With each schema's columns sorted by ascending
frequency, the first ``2k + 1`` columns shared by two similar schemas must fall within a short
prefix of both lists. When those are hashed into ``k`` buckets, at least three land in the same
bucket, so only schemas that share a triple of rare columns are compared. ``k`` grows with schema
width, which keeps the number of triples proportional to the number of columns.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.names import TABLE_KEY, qualified_table_name
from lakeferry.operators.descriptions import filter_column_lines, parse_detailed_tables
from lakeferry.operators.skew import join_in_blocks, skew_safe_join
from lakeferry.scratch import materialize

MIN_COLUMNS = 5


def _collect_column_sets(describe_rows: DataFrame) -> DataFrame:
    views = parse_detailed_tables(describe_rows).filter(F.col("table_type") == "VIEW")
    return (
        filter_column_lines(describe_rows)
        .groupBy(TABLE_KEY)
        .agg(F.sort_array(F.collect_set(F.lower("col_name"))).alias("columns"))
        .filter(F.size("columns") >= MIN_COLUMNS)
        .join(views, TABLE_KEY, "left_anti")
        .select(
            qualified_table_name().alias("table"),
            F.unhex(F.md5(F.to_json("columns"))).alias("schema"),
            "columns",
        )
    )


def _bucket_count(width: Column) -> Column:
    """Return the hash bucket count: 1 below 16 columns, doubling each time the width doubles."""
    return F.greatest(F.pow(2, F.length(F.bin(width)) - 4).cast("int"), F.lit(1))


def _build_rare_column_prefixes(schemas: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each schema's prefix tokens for every bucket count a matching schema could need.

    Columns unique to one schema occupy the first prefix positions but are omitted from the result.
    """
    tokens = schemas.select("schema", F.explode("columns").alias("token")).withColumn(
        "token", F.xxhash64("token")
    )
    shared_token = F.when(F.col("count") > 1, F.struct("count", "token"))
    tokens_by_frequency = F.sort_array(F.collect_list(shared_token)).token
    width = F.col("width")
    min_overlap = F.ceil(width * threshold.numerator / threshold.denominator)
    max_match_width = F.floor(width * threshold.denominator / threshold.numerator)
    bucket_counts = F.array_distinct(
        F.array(_bucket_count(width), _bucket_count(max_match_width))
    )
    prefix = F.slice("tokens", 1, F.col("spare") + 2 * F.col("classes") + 1)
    return (
        skew_safe_join(tokens, tokens.groupBy("token").count(), ["token"], "inner")
        .groupBy("schema")
        .agg(F.count("*").alias("width"), tokens_by_frequency.alias("tokens"))
        .withColumn("spare", (F.size("tokens") - min_overlap).cast("int"))
        .filter(F.col("spare") >= 0)
        .withColumn("classes", F.explode(bucket_counts))
        .select("schema", "classes", F.explode(prefix).alias("token"))
    )


def _compute_signatures(schemas: DataFrame, threshold: Fraction) -> DataFrame:
    """Hash every triple of a schema's prefix tokens that fall into the same bucket."""
    triples = (
        _build_rare_column_prefixes(schemas, threshold)
        .groupBy("schema", "classes", F.pmod("token", "classes"))
        .agg(F.sort_array(F.collect_list("token")).alias("rest"))
        .select("schema", "rest", F.lit(0).alias("signature"))
    )
    for _ in range(3):
        triples = triples.select("*", F.posexplode("rest")).select(
            "schema",
            F.slice("rest", F.col("pos") + 2, F.size("rest")).alias("rest"),
            F.xxhash64("signature", "col").alias("signature"),
        )
    return triples.drop("rest")


def _find_similar_schemas(schemas: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs of distinct schemas, ``a`` and ``b``, that meet the similarity threshold."""
    signatures = _compute_signatures(schemas, threshold)
    signature_counts = (
        signatures.groupBy("signature").count().filter(F.col("count") > 1)
    )
    shared_signatures = materialize(
        skew_safe_join(signatures, signature_counts, ["signature"], "inner")
    )
    join_sides = [shared_signatures.withColumnRenamed("schema", side) for side in "ab"]
    candidates = (
        join_in_blocks(*join_sides, key="signature", left_id="a", left_size="count")
        .filter(F.col("a") < F.col("b"))
        .select("a", "b")
        .distinct()
    )
    for side in "ab":
        aliased_schemas = schemas.toDF(side, f"columns_{side}", f"tables_{side}")
        candidates = skew_safe_join(candidates, aliased_schemas, [side], "inner")
    overlap = F.size(F.array_intersect("columns_a", "columns_b"))
    similarity = overlap / (F.size("columns_a") + F.size("columns_b") - overlap)
    scored_pairs = candidates.select(
        "a", "b", "tables_a", "tables_b", similarity.alias("similarity")
    )
    return scored_pairs.filter(F.col("similarity") >= float(threshold))


def find_similar_tables(describe_rows: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return table pairs whose column names have a Jaccard similarity of at least ``threshold``."""
    if not 0.5 <= threshold <= 1:
        raise ValueError("the threshold must lie between 0.5 and 1")
    tables = materialize(_collect_column_sets(describe_rows))
    schemas = tables.groupBy("schema", "columns").count()
    exact_matches = schemas.filter(F.col("count") > 1).select(
        "schema", "schema", "count", "count", F.lit(1.0)
    )
    pairs = _find_similar_schemas(schemas, Fraction(str(threshold))).union(
        exact_matches
    )
    schema_tables = skew_safe_join(
        tables.select("table", "schema"), tables.groupBy("schema").count(), ["schema"]
    )
    for side in "ab":
        aliased_tables = schema_tables.toDF(f"table_{side}", side, f"tables_{side}")
        pairs = join_in_blocks(
            aliased_tables, pairs, side, f"table_{side}", f"tables_{side}"
        )
    return pairs.filter(
        (F.col("a") != F.col("b")) | (F.col("table_a") < F.col("table_b"))
    ).select(
        F.least("table_a", "table_b").alias("first_table"),
        F.greatest("table_a", "table_b").alias("second_table"),
        "similarity",
    )
