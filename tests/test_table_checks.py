"""Tests that fingerprints and row comparisons detect table changes without false positives."""

import random
from collections import Counter

from lakeferry.functions.hashing import row_hash
from lakeferry.operators import table_checks
from lakeferry.operators.queries import table_fingerprints
from lakeferry.operators.table_checks import (
    compare_rows,
    find_copy_mismatch,
    compute_fingerprints,
)
from tests.support import create_df, run_sql, to_sorted_tuples

NESTED_SCHEMA = "a string, b string, tags array<array<string>>, origin struct<x: int>, notes map<int, int>"
NEAR_DUPLICATE_ROWS = [
    {},
    {"a": ""},
    {"b": ""},
    {"a": "x", "b": "y"},
    {"a": "y", "b": "x"},
    {"a": "xy", "b": ""},
    {"tags": []},
    {"tags": [None]},
    {"tags": [[]]},
    {"tags": [["x", None]]},
    {"tags": [[None, "x"]]},
    {"tags": [["x"], [None]]},
    {"origin": (None,)},
    {"notes": {}},
    {"notes": {1: None}},
    {"notes": {1: 2}},
    {"notes": {2: 1}},
]


def test_near_duplicate_rows_have_distinct_hashes(spark):
    df = spark.createDataFrame(NEAR_DUPLICATE_ROWS, NESTED_SCHEMA)
    assert df.select(row_hash(df.schema)).distinct().count() == len(NEAR_DUPLICATE_ROWS)


def test_fingerprint_ignores_order_but_not_duplicates(spark):
    def get_fingerprint(*maps):
        values = ", ".join(f"(map({entries}))" for entries in maps)
        return compute_fingerprints(spark.sql(f"VALUES {values}")).first().fingerprint

    assert get_fingerprint("1, 2, 3, 4", "5, 6") == get_fingerprint(
        "5, 6", "3, 4, 1, 2"
    )
    assert get_fingerprint("1, 2", "1, 2") != get_fingerprint("5, 6", "5, 6")


def test_each_table_has_unique_fingerprint(spark, any_inventory):
    sql = "SELECT db_name, table_name, count(*) FROM live_rows GROUP BY ALL"
    expected = [tuple(row.values()) for row in run_sql(sql, any_inventory).to_pylist()]
    actual = to_sorted_tuples(table_fingerprints(spark, any_inventory))
    assert sorted(row[:3] for row in actual) == sorted(expected)
    assert len({row[3] for row in actual}) == len(actual)


def test_compare_rows_respects_duplicates_and_nested_nulls(spark):
    schema = "`a.b` string, tags array<string>, origin struct<x: string, y: string>"
    common_rows = [("same", [None], None)]
    source = [
        *common_rows * 3,
        ("", [], None),
        ("x", ["a", None], None),
        ("y", None, ("p", None)),
    ]
    target = [
        *common_rows * 2,
        (None, [], None),
        ("x", [None, "a"], None),
        ("y", None, (None, "p")),
    ]
    source, target = (spark.createDataFrame(rows, schema) for rows in (source, target))
    assert to_sorted_tuples(compare_rows(source, target)) == [(6, 5, 4, 3, False)]
    assert to_sorted_tuples(compare_rows(source, source)) == [(6, 6, 0, 0, True)]
    assert to_sorted_tuples(compare_rows(source.limit(0), target.limit(0))) == [
        (0, 0, 0, 0, True)
    ]


def test_compare_rows_matches_python_multiset_difference(spark):
    rng = random.Random(2)
    source = [
        (rng.choice(["kept", "flawed", None]), rng.randrange(40)) for _ in range(400)
    ]
    target = [row for row in source if row[0] == "kept" or rng.random() < 0.9]
    target += [("flawed", 3), ("flawed", 99), ("new", 1)]
    counters = Counter(source), Counter(target)
    multisets = [*counters, counters[0] - counters[1], counters[1] - counters[0]]
    totals = [
        Counter(table for table, _ in multiset.elements()) for multiset in multisets
    ]
    expected = [
        (table, *(total[table] for total in totals), table == "kept")
        for table in ("flawed", "kept", "new", None)
    ]
    dfs = (create_df(spark, "table string, n int", *rows) for rows in (source, target))
    assert to_sorted_tuples(compare_rows(*dfs, ["table"])) == expected


def test_row_comparison_runs_only_for_mismatched_copy(spark, monkeypatch):
    df = spark.range(100)
    assert (
        find_copy_mismatch(df, spark.range(1, 102))
        == "the copy lacks 1 rows and adds 2"
    )
    assert "order or type" in find_copy_mismatch(df, df.select(df.id.cast("int")))
    monkeypatch.delattr(table_checks, "compare_rows")
    assert find_copy_mismatch(df, df.repartition(3)) is None
