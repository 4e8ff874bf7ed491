"""Skew-tolerant joins, running aggregates and row numbering."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lakeferry.scratch import checkpoint, materialize

BLOCK_ROWS = 1_000


def skew_safe_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows``, which may be skewed on ``join_keys``, to ``lookup_df``.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle and nothing downstream relies on their partitioning. Aggregating the lookup
    side or the result by the join keys would prevent that. A null-safe comparison hashes the keys
    differently, which gives the join its own shuffles. Spark still broadcasts the lookup side if
    it is small enough.
    """
    aliases = {key: f"looked_up_{key}" for key in join_keys}
    if not nulls_match:
        lookup_df = lookup_df.filter(
            " AND ".join(f"`{key}` IS NOT NULL" for key in join_keys)
        )
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def with_running_aggregates(
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregations: Mapping[str, Callable[[str], Column]],
    backwards: bool = False,
) -> DataFrame:
    """Replace each column in ``aggregations`` with its aggregate over the key's preceding events.

    ``backwards`` uses the following events instead. Each aggregate must be able to merge its own
    partial results, as ``sum`` and ``max`` can. No task needs all events for a key: events are
    range-partitioned about evenly, and a key that continues into another partition is seeded
    there with one extra row holding its running aggregate.
    """
    sort_cols = [F.desc(name) if backwards else F.asc(name) for name in order]
    partitioned_df = materialize(
        events.repartitionByRange(*keys, *sort_cols).withColumn(
            "range", F.spark_partition_id()
        )
    )

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_fn(name).over(preceding_window)
            for name, agg_fn in aggregations.items()
        }

    cross_range_window = Window.partitionBy(*keys).orderBy("range")
    carryover_df = (
        partitioned_df.groupBy(*keys, "range")
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in aggregations.items()))
        .withColumns(
            {
                **aggregate_preceding(cross_range_window),
                "carried": F.row_number().over(cross_range_window) > 1,
            }
        )
        .filter("carried")
    )
    within_range_window = Window.partitionBy(*keys, "range").orderBy(
        F.desc("carried"), *sort_cols
    )
    return (
        partitioned_df.unionByName(carryover_df, allowMissingColumns=True)
        .withColumns(aggregate_preceding(within_range_window))
        .filter(F.col("carried").isNull())
        .drop("range", "carried")
    )


def with_global_row_number(
    rows: DataFrame, order: Sequence[Column], name: str
) -> DataFrame:
    """Add a zero-based row number in ``order`` without shuffling all rows to a single partition.

    Rows are range-partitioned and sorted. Only the per-partition counts are gathered, to offset
    each partition's local row numbers.
    """
    partitioned_df = checkpoint(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"range": F.spark_partition_id(), name: F.monotonically_increasing_id()}
        )
    )
    sizes_df = partitioned_df.groupBy("range").agg(
        F.count("*").alias("size"), F.min(name).alias("first")
    )
    preceding_count = F.sum("size").over(Window.orderBy("range")) - F.col("size")
    offsets_df = sizes_df.select(
        "range", (preceding_count - F.col("first")).alias("offset")
    )
    return (
        partitioned_df.join(F.broadcast(offsets_df), "range")
        .withColumn(name, F.col(name) + F.col("offset"))
        .drop("range", "offset")
    )


def join_in_blocks(
    left_df: DataFrame, right_df: DataFrame, key: str, left_id: str, left_size: str
) -> DataFrame:
    """Run a salted inner join for keys with high fan-out, which Spark can't detect as skew.

    Both sides must have ``left_size``, the left row count per key. Left rows are hashed into
    blocks by ``left_id``, and right rows are replicated to every block so blocks join in parallel.
    """
    num_blocks = F.ceil(F.col(left_size) / BLOCK_ROWS)
    salted_df = left_df.withColumn("block", F.pmod(F.xxhash64(left_id), num_blocks))
    replicated_df = right_df.withColumn(
        "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    # A fixed partition count stops AQE from coalescing blocks because their input is small.
    num_partitions = int(left_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sides = (
        side.drop(left_size).repartition(num_partitions, key, "block")
        for side in (salted_df, replicated_df)
    )
    return next(sides).join(next(sides), [key, "block"]).drop("block")
