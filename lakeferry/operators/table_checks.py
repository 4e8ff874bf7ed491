"""Validate table copies with fingerprints, row comparison, control totals, profiles and samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.hashing import row_hash
from lakeferry.functions.names import sql_name
from lakeferry.operators.skew import skew_safe_join
from lakeferry.scratch import materialize

SKETCH_PRECISION = 14
SPARE_CONTENDERS = 100


def compute_fingerprints(rows: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the ``row_count`` and a ``fingerprint`` of all values for each group.

    The fingerprint sums the row hashes, so duplicates affect it but row order and file layout
    don't. Each workspace can compute its own in one scan, so no cluster needs access to both.
    """
    hash_sum = F.sum(row_hash(rows.schema).cast("decimal(28,0)"))
    fingerprint = F.coalesce(hash_sum, F.lit(0)).cast("string")
    return rows.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"), fingerprint.alias("fingerprint")
    )


def compare_rows(
    source: DataFrame, target: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compare two DataFrames as multisets of rows, returning one row of counts per group.

    Each row is hashed to 128 bits map-side. Both sides then go through a single aggregation, so
    there is no join, and a heavily duplicated row is collapsed before the shuffle.
    """
    combined_df = source.withColumn("_in_source", F.lit(True)).unionByName(
        target.withColumn("_in_source", F.lit(False))
    )
    schema = combined_df.drop("_in_source").schema
    in_source = F.col("_in_source")
    hashes = [row_hash(schema, seed).alias(f"_hash_{seed}") for seed in (0, 1)]
    counts_df = combined_df.groupBy(*group_cols, *hashes).agg(
        F.count_if(in_source).alias("source_rows"),
        F.count_if(~in_source).alias("copy_rows"),
    )
    count_diff = F.col("source_rows") - F.col("copy_rows")
    metrics = {
        "source_rows": F.col("source_rows"),
        "copy_rows": F.col("copy_rows"),
        "missing_rows": F.greatest(count_diff, F.lit(0)),
        "extra_rows": F.greatest(-count_diff, F.lit(0)),
    }
    return (
        counts_df.groupBy(*group_cols)
        .agg(
            *(
                F.coalesce(F.sum(metric), F.lit(0)).alias(name)
                for name, metric in metrics.items()
            )
        )
        .withColumn("identical", F.col("missing_rows") + F.col("extra_rows") == 0)
    )


def find_copy_mismatch(source: DataFrame, target: DataFrame) -> str | None:
    """Describe how ``target`` differs from ``source``, if at all. A match shuffles no data rows."""
    source_fingerprint, target_fingerprint = (
        compute_fingerprints(source).union(compute_fingerprints(target)).collect()
    )
    if source_fingerprint == target_fingerprint:
        return None
    comparison = compare_rows(source, target).first()
    if comparison.identical:
        return "the copy's columns differ in order or type"
    return f"the copy lacks {comparison.missing_rows} rows and adds {comparison.extra_rows}"


def compute_control_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    amount_col: str = "amount",
    id_col: str | None = None,
) -> DataFrame:
    """Compute ``row_count``, ``id_count`` (if ``id_col`` is given) and ``amount_sum`` per group."""
    id_aggs = [F.count_distinct(id_col).alias("id_count")] if id_col else []
    return rows.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"), *id_aggs, F.sum(amount_col).alias("amount_sum")
    )


def profile_columns(
    rows: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count per group and column.

    One pass builds a HyperLogLog sketch per column, accurate to about 1%; only the sketches are
    shuffled.
    """

    def build_profile(name: str) -> Column:
        value_hash = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        estimate = F.hll_sketch_estimate(F.hll_sketch_agg(value_hash, SKETCH_PRECISION))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(name)).alias("null_count"),
            F.least(estimate, F.count(name)).alias("distinct_estimate"),
        )

    profiles_df = rows.groupBy(*group_cols).agg(
        F.array(*map(build_profile, columns)).alias("profiles")
    )
    return profiles_df.select(*group_cols, F.inline("profiles"))


def _is_sample_candidate(waiting_time: Column, size: int) -> Column:
    """Check whether a row passes the pre-ranking filter, which keeps about ``2 * size`` per group.

    The probability of keeping fewer than ``size`` is below 1e-21 for every size (Meng, 2013).
    """
    return -F.expm1(-waiting_time) * F.col("table_rows") <= 2 * size + SPARE_CONTENDERS


def sample_rows(
    rows: DataFrame, group_cols: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of ``size`` rows per group, with the group size as ``table_rows``.

    Each row gets an exponential waiting time derived from its content hash and the smallest times
    are selected, so the sample doesn't depend on row order or file layout. Duplicates are sampled
    independently, but only their first ``size`` order statistics are generated: each interarrival
    time is an exponential variate divided by the number of remaining duplicates. Only hashes are
    shuffled, only a group's prefiltered candidates are ranked in one task, and a second scan
    fetches the selected rows.
    """

    def draw_interarrival_time(occurrence: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64("_hash", occurrence), 11) + 1
        ) / float(1 << 53)
        return -F.ln(uniform) / (F.col("copies") - occurrence + 1)

    def select_earliest(candidates_df: DataFrame, waiting_time: Column) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy("waiting_time", "_hash")
        )
        scored_df = candidates_df.withColumn("waiting_time", waiting_time)
        return scored_df.withColumn("place", rank).filter(F.col("place") <= size)

    hashed_df = rows.withColumn("_hash", row_hash(rows.schema, seed))
    keys = [*group_cols, "_hash"]
    hash_counts_df = hashed_df.groupBy(keys).agg(F.count("*").alias("copies"))
    group_sizes_df = hash_counts_df.groupBy(*group_cols).agg(
        F.sum("copies").alias("table_rows")
    )
    first_arrival = draw_interarrival_time(F.lit(1))
    counts_df = skew_safe_join(
        hash_counts_df, group_sizes_df, group_cols, "inner", nulls_match=True
    )
    occurrences_df = select_earliest(
        counts_df.filter(_is_sample_candidate(first_arrival, size)), first_arrival
    ).withColumn(
        "copy",
        F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(size)).cast("int"))),
    )
    arrival_time = F.aggregate(
        F.sequence(F.lit(1), "copy"),
        F.lit(0.0),
        lambda acc, occurrence: acc + draw_interarrival_time(occurrence),
    )
    grouped_sample = select_earliest(occurrences_df, arrival_time).groupBy(
        *keys, "table_rows"
    )
    sampled_hashes_df = materialize(grouped_sample.agg(F.count("*").alias("_times")))
    value_cols = [sql_name(name) for name in rows.columns if name not in group_cols]
    return (
        skew_safe_join(hashed_df, sampled_hashes_df, keys, "inner", nulls_match=True)
        .distinct()
        .withColumn("_times", F.explode(F.sequence(F.lit(1), "_times")))
        .select(*group_cols, "table_rows", *value_cols)
    )
