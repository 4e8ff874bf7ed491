"""Test that the data skew helpers return correct results and distribute work across tasks."""

import random
from collections import Counter

from pyspark.sql import functions as F

from lakeferry.operators import skew
from tests.support import timestamp_at_minute, create_df, to_sorted_tuples


def test_skew_safe_join_matches_null_keys_only_when_enabled(spark):
    df = create_df(spark, "key string, n int", ("a", 1), (None, 2), ("", 3))
    lookup_df = create_df(spark, "key string, fact string", ("a", "x"), (None, "y"))
    default_join_df = skew.skew_safe_join(df, lookup_df, ["key"])
    assert to_sorted_tuples(default_join_df, "n", "fact") == [
        (1, "x"),
        (2, None),
        (3, None),
    ]
    null_safe_join_df = skew.skew_safe_join(
        df, lookup_df, ["key"], "inner", nulls_match=True
    )
    assert to_sorted_tuples(null_safe_join_df, "n", "fact") == [(1, "x"), (2, "y")]


def test_skew_safe_join_lets_aqe_split_hot_key_between_aggregations(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.nullif("id", F.lit(1)))
    df = spark.range(0, 90_000, 1, 8).withColumn("key", key)
    min_ids_df = df.groupBy("key").agg(F.min("id").alias("first"))
    span = F.max(F.col("id") - F.col("first"))
    spans_df = skew.skew_safe_join(df, min_ids_df, ["key"]).groupBy("key").agg(span)
    assert dict(spans_df.collect())[-1] == 89_997
    assert "skew=true" in spans_df._jdf.queryExecution().executedPlan().toString()


def test_running_totals_match_brute_force_sums(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    keys = ["hot", "hot", "cold", None]
    events = [
        (
            rng.choice(keys),
            timestamp_at_minute(rng.randrange(40) * 7),
            n,
            rng.choice([None, n]),
        )
        for n in range(300)
    ]
    df = create_df(
        spark, "key string, time timestamp_ntz, n int, total bigint", *events
    )
    for descending in (False, True):
        totals_df = skew.with_running_aggregates(
            df, ["key"], ["time", "n"], {"total": F.sum}, descending
        )
        expected = {}
        for key, time, n, _ in events:
            other_events = [
                e for e in events if e[0] == key and e[2] != n and e[3] is not None
            ]
            values = [e[3] for e in other_events if (e[1:3] > (time, n)) == descending]
            expected[n] = sum(values) if values else None
        assert to_sorted_tuples(totals_df, "n", "total") == sorted(
            expected.items(), key=repr
        )


def test_global_row_numbers_are_contiguous_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(1000).withColumn("size", F.greatest(F.col("id") % 7, F.lit(4)))
    ranked_rows = skew.with_global_row_number(
        df, [F.desc("size"), F.col("id")], "rank"
    ).collect()
    sorted_rows = sorted(ranked_rows, key=lambda row: (-row.size, row.id))
    assert [row.rank for row in sorted_rows] == list(range(1000))


def test_join_in_blocks_returns_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(skew, "BLOCK_ROWS", 4)
    hot_key_rows = [("k", n, 30) for n in range(30)]
    left_df = create_df(
        spark, "key string, a int, size int", *hot_key_rows, ("j", 0, 1)
    )
    right_df = create_df(
        spark, "key string, b int, size int", ("k", 1, 30), ("k", 2, 30), ("j", 3, 1)
    )
    pairs = to_sorted_tuples(
        skew.join_in_blocks(left_df, right_df, "key", "a", "size"), "a", "b"
    )
    assert Counter(pairs) == Counter(
        [(a, b) for a in range(30) for b in (1, 2)] + [(0, 3)]
    )
