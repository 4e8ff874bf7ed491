"""Validate results that have no exact SQL equivalent against exact counts and held-out data."""

import bisect
import itertools
import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lakeferry import schemas
from lakeferry.functions.names import TABLE_KEY
from lakeferry.operators import queries as operator_queries
from lakeferry.operators.equivalent_sql import EXACT_TABLE_PROFILE
from lakeferry.operators.table_checks import sample_rows
from lakeferry.plans import queries as plan_queries
from lakeferry.plans.near_copies import find_similar_tables
from lakeferry.plans.risk import predict_failure_risks, get_first_attempts
from lakeferry.reports import queries as report_queries
from lakeferry.reports.failures import cluster_failure_causes
from lakeferry.sources.datasets import load_datasets, create_local_df
from lakeferry.sources.manifest import read_manifest
from tests.support import (
    make_describe_rows,
    create_df,
    record,
    run_sql,
    get_sample_inventory_dir,
    to_sorted_tuples,
)


def test_profiles_are_close_to_exact_counts(spark, any_inventory):
    exact = run_sql(EXACT_TABLE_PROFILE, any_inventory).to_pylist()
    expected = {tuple(row.values())[:5]: row["distinct_count"] for row in exact}
    actual = to_sorted_tuples(
        operator_queries.approx_table_profile(spark, any_inventory)
    )
    assert sorted(row[:5] for row in actual) == sorted(expected)
    for *profile_key, estimate in actual:
        exact_count = expected[tuple(profile_key)]
        assert abs(estimate - exact_count) <= min(
            exact_count, max(2, 0.05 * exact_count)
        )


def test_size_quantiles_are_within_rank_tolerance(spark, any_inventory):
    sql = """
        SELECT nullif(regexp_extract(file_path, '^[A-Za-z0-9]+:/+[^/]*'), '') AS root,
            list(size_bytes ORDER BY size_bytes) AS sizes
        FROM warehouse_listing GROUP BY ALL"""
    sizes_by_root = {
        row["root"]: row["sizes"] for row in run_sql(sql, any_inventory).to_pylist()
    }
    actual = to_sorted_tuples(
        report_queries.approx_file_size_quantiles(spark, any_inventory)
    )
    assert len(actual) == len(sizes_by_root)
    for root, count, total, *quantiles in actual:
        sizes = sizes_by_root[root]
        assert (count, total) == (len(sizes), sum(sizes))
        for probability, size in zip((0.5, 0.9, 0.99), quantiles):
            assert size in sizes
            assert bisect.bisect_left(sizes, size) / count <= probability + 0.002
            assert bisect.bisect_right(sizes, size) / count >= probability - 0.002


def test_audit_samples_are_subsets_of_source_tables(spark, any_inventory):
    columns = [*TABLE_KEY, *operator_queries.AUDITED_COLUMNS]
    source_counts = Counter(
        to_sorted_tuples(*load_datasets(spark, any_inventory, "live_rows"), *columns)
    )
    sample_df = operator_queries.sample_rows_for_audit(spark, any_inventory)
    assert Counter(to_sorted_tuples(sample_df, *columns)) <= source_counts
    table_counts = Counter(row[:2] for row in source_counts.elements())
    expected = {
        (*table, count): min(count, 200) for table, count in table_counts.items()
    }
    assert Counter(to_sorted_tuples(sample_df, *TABLE_KEY, "table_rows")) == expected


def test_sample_is_uniform_over_duplicates_and_independent_of_partitioning(spark):
    value = F.when(F.col("id") < 10_000, -1).when(
        F.col("id") < 20_000, F.col("id") % 50
    )
    df = (
        spark.range(30_000)
        .select(F.lit("t"), value.otherwise(F.col("id")))
        .toDF("t", "v")
    )
    sample = to_sorted_tuples(sample_rows(df, ["t"], 900), "v")
    counts = Counter(
        "one row" if v < 0 else "fifty rows" if v < 50 else "unique" for (v,) in sample
    )
    assert len(sample) == 900
    assert all(
        250 <= counts[group] <= 350 for group in ("one row", "fifty rows", "unique")
    )
    assert to_sorted_tuples(sample_rows(df.repartition(5), ["t"], 900), "v") == sample
    assert to_sorted_tuples(sample_rows(df, ["t"], 900, seed=1), "v") != sample


@pytest.mark.parametrize("size", [1, 3000])
def test_prefiltering_candidates_does_not_change_sample(spark, monkeypatch, size):
    table = F.when(F.col("id") < 20, "small").when(F.col("id") < 60_000, "large")
    df = spark.range(64_000).select(table, F.col("id") % 40_000).toDF("t", "v")
    sample = to_sorted_tuples(sample_rows(df, ["t"], size))
    monkeypatch.setattr("lakeferry.operators.table_checks.SPARE_CONTENDERS", 64_000)
    assert to_sorted_tuples(sample_rows(df, ["t"], size)) == sample
    assert len(sample) == 2 * size + min(size, 20)


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_finds_all_similar_tables_across_column_counts(spark, threshold):
    rng, tables = random.Random(5), {}
    for width in (4, 5, 6, 12, 15, 16, 19, 31, 32, 60, 64, 500):
        base_cols = [f"c{n}" for n in rng.sample(range(700), width)]
        for variant in range(8):
            retained_cols = rng.sample(base_cols, width - rng.randint(0, width // 4))
            added_cols = [
                f"c{rng.randrange(900)}" for _ in range(rng.randint(0, width // 4))
            ]
            tables[f"d.w{width}_{variant}"] = (
                {*retained_cols, *added_cols} if variant > 2 else set(base_cols)
            )
    describe_rows = [
        row
        for name, columns in tables.items()
        for row in make_describe_rows(name, columns)
    ]
    expected = [
        (first, second, len(a & b) / len(a | b))
        for (first, a), (second, b) in itertools.combinations(sorted(tables.items()), 2)
        if min(len(a), len(b)) >= 5 and len(a & b) / len(a | b) >= threshold
    ]
    actual_df = find_similar_tables(
        create_local_df(spark, describe_rows, schemas.DESCRIBE_ROWS), threshold
    )
    assert to_sorted_tuples(actual_df) == sorted(expected, key=repr)


def test_waves_are_balanced_and_written_as_manifests(spark, tmp_path):
    output = str(tmp_path / "waves")
    inventory_dir = get_sample_inventory_dir("sf0.01")
    plan = plan_queries.balance_copy_waves(
        spark, inventory_dir, output=output
    ).collect()
    waves = [[row for row in plan if row.wave == wave] for wave in range(1, 17)]
    sizes = [[row.total_bytes for row in wave] for wave in waves]
    assert sum(map(len, waves)) == len(plan)
    assert max(sum(wave) - max(wave) for wave in sizes) <= min(map(sum, sizes))
    entries = [
        (f"{row.db_name}.{row.table_name}", row.new_location) for row in waves[2]
    ]
    assert to_sorted_tuples(read_manifest(spark, f"{output}/wave=3")) == sorted(
        entries, key=repr
    )


def test_retry_manifest_round_trips(spark, tmp_path):
    output = str(tmp_path / "retry")
    entries = plan_queries.retry_manifest(
        spark, get_sample_inventory_dir("sf0.01"), output
    ).collect()
    expected = [(row.full_name or None, row.new_location or None) for row in entries]
    assert (
        to_sorted_tuples(read_manifest(spark, output))
        == sorted(expected, key=repr)
        != []
    )


def test_risk_model_ranks_held_out_failures_higher_without_leakage(spark):
    dataset_names = "tracking_log", "describe_rows", "warehouse_listing"
    log_df, *catalog_dfs = load_datasets(
        spark, get_sample_inventory_dir("sf0.1"), *dataset_names
    )
    risks_df = predict_failure_risks(log_df, *catalog_dfs, datetime(2024, 4, 1))
    held_out = to_sorted_tuples(
        risks_df.join(get_first_attempts(log_df), TABLE_KEY),
        "status_code",
        "failure_risk",
    )
    failed, copied = (
        [risk for code, risk in held_out if code == label] for label in (-1, 1)
    )
    concordant_pairs = sum(
        (pos > neg) + (pos == neg) / 2 for pos in failed for neg in copied
    )
    assert min(len(failed), len(copied)) >= 100
    assert concordant_pairs / (len(failed) * len(copied)) >= 0.85
    train_only_risks_df = predict_failure_risks(
        log_df.filter("logged_at < '2024-04-01'"), *catalog_dfs, datetime(2024, 4, 1)
    )
    assert to_sorted_tuples(train_only_risks_df) == to_sorted_tuples(risks_df)


def test_each_unattempted_table_gets_one_valid_probability(spark, any_inventory):
    for cutoff in (datetime(2000, 1, 1), datetime(2024, 3, 31)):
        risks = to_sorted_tuples(
            plan_queries.predict_copy_failure(spark, any_inventory, cutoff)
        )
        assert len({row[:2] for row in risks}) == len(risks)
        assert all(0 <= risk <= 1 for *_, risk in risks)


def test_errors_are_clustered_by_template(spark):
    # These errors and stack traces are synthetic test data.
    rng = random.Random(2)
    words = ["".join(pair) for pair in itertools.permutations("abcdefg", 2)]
    templates = {
        "Fault: column {word} has another type": 60,
        "Fault: bucket {word} refuses all writes": 40,
        "Fault: step {number} lost s3a://{word}/x\nCaused by: timeout": 25,
        "disk full": 1,
    }
    reasons = [
        template.format(word=rng.choice(words), number=rng.randrange(999))
        + "".join(f"\n\tat {name}.run" for name in rng.sample(words, rng.randrange(4)))
        for template, count in templates.items()
        for _ in range(count)
    ]
    failures = [
        record("d.t", -1, 0, reason=text) for text in [*reasons, None, "", "None"]
    ]
    success = record("d.t", 1, 0, reason="success")
    log_df = create_local_df(spark, [*failures, success], schemas.TRACKING_LOG)
    causes_df = cluster_failure_causes(
        log_df, create_df(spark, schemas.BOOTSTRAP_OUTCOMES)
    )
    assert dict(to_sorted_tuples(causes_df, "cause", "failure_count")) == {
        "fault: column * has another type": 60,
        "fault: bucket * refuses all writes": 40,
        "fault: step * lost * caused by: timeout": 25,
        "disk full": 1,
    }
    for (typical_message,) in to_sorted_tuples(causes_df, "typical_message"):
        assert any(reason.startswith(typical_message) for reason in reasons)
