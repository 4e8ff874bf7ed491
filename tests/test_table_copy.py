"""Tests that table copies preserve source values and leave unrelated data unchanged."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeferry.operators.table_copy import copy_table, refresh_partitions
from lakeferry.sources.tables import TableLayout, StoredTable, read_table
from tests.support import create_df, make_tree, read_tree, to_sorted_tuples

EDGE_CASE_STRINGS = [
    None,
    "",
    "NULL",
    " pad ",
    "a|b,c",
    '"',
    'x\\"y',
    "ends\\",
    "a\nb",
    "a\r\nb",
    "\r",
    "#x",
    "倉庫",
]


def make_stored_table(df, layout=TableLayout()):
    return StoredTable(df, "/elsewhere", layout)


def test_csv_copy_preserves_all_values(spark, tmp_path):
    timestamp = datetime(2024, 3, 31, 2, 30, 0, 123456)
    values = (
        Decimal("987654321098765.43"),
        0.1 + 0.2,
        timestamp,
        timestamp,
        date(2024, 2, 29),
    )
    df = spark.createDataFrame(
        [(text, *values) for text in [*EDGE_CASE_STRINGS, "long " * 300_000]]
        + [(None,) * 6],
        "note string, amount decimal(18,2), score double, "
        "at timestamp_ntz, zoned timestamp, day date",
    )
    options = {
        "Header": "true",
        "sep": "|",
        "multiLine": "true",
        "lineSep": "\n",
        "escape": '"',
    }
    layout = TableLayout("csv", {**options, "nullValue": "\\N"})
    first_path = str(tmp_path / "first")
    second_path = str(tmp_path / "second")
    copy_table(make_stored_table(df, layout), first_path)
    copy_table(read_table(spark, first_path, layout, df.schema), second_path)
    assert to_sorted_tuples(
        read_table(spark, second_path, layout, df.schema).rows
    ) == to_sorted_tuples(df)
    assert next(tmp_path.glob("second/*.csv")).read_bytes().startswith(b"note|amount|")


def test_partition_values_remain_strings(spark, tmp_path):
    codes = [
        "01",
        "1",
        "1e3",
        "a/b",
        "x=y",
        "50%",
        "höhe",
        "North",
        "north",
        " s ",
        None,
    ]
    df = create_df(spark, "n int, code string", *enumerate([*codes, ""]))
    layout = copy_table(make_stored_table(df), str(tmp_path), ["code"])
    target_df = read_table(spark, str(tmp_path), layout, df.schema).rows
    assert dict(to_sorted_tuples(target_df)) == dict(enumerate([*codes, None]))
    assert len(list(tmp_path.glob("code=*"))) == len(codes)


def test_copy_overwrites_entire_target_despite_dynamic_overwrite_mode(
    spark, tmp_path, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    make_tree(tmp_path, {"/t_old/neighbour": b"n"})
    target = str(tmp_path / "t")
    stale_df = create_df(spark, "legacy string, day int", ("x", 1), ("y", 2))
    stale_df.write.partitionBy("day").parquet(target)
    copy_table(
        make_stored_table(create_df(spark, "n int, day int", (7, 2))), target, ["day"]
    )
    target_df = read_table(spark, target).rows
    assert [row.asDict() for row in target_df.collect()] == [{"n": 7, "day": 2}]
    assert read_tree(tmp_path / "t_old") == {"/neighbour": b"n"}


def test_copy_merges_source_file_schemas(spark, tmp_path):
    source = str(tmp_path / "source")
    target = str(tmp_path / "target")
    create_df(spark, "id int, old int", (1, 10)).write.parquet(source)
    create_df(spark, "new string, id int", ("x", 2)).write.mode("append").parquet(
        source
    )
    copy_table(read_table(spark, source), target)
    assert to_sorted_tuples(spark.read.parquet(target), "id", "old", "new") == [
        (1, 10, None),
        (2, None, "x"),
    ]


@pytest.mark.parametrize(
    ("location", "layout", "complaint"),
    [
        ("/elsewhere", TableLayout("csv"), "nested column tags"),
        (
            "/elsewhere",
            TableLayout(partition_columns=("day",)),
            "no partition column day",
        ),
        ("{target}/", TableLayout(), "overlaps"),
        ("file:{target}/inner", TableLayout(), "overlaps"),
        ("{target}/..", TableLayout(), "overlaps"),
    ],
)
def test_invalid_copy_leaves_target_unchanged(
    spark, tmp_path, location, layout, complaint
):
    target = make_tree(tmp_path, {"/precious": b"p"})
    df = spark.range(1).withColumn("tags", F.array("id"))
    with pytest.raises(ValueError, match=complaint):
        copy_table(StoredTable(df, location.format(target=target), layout), target)
    assert read_tree(target) == {"/precious": b"p"}


def test_refresh_fully_rewrites_only_changed_partitions(spark, tmp_path):
    old_rows = [(1, "kept"), (2, "late"), (3, None)]
    new_rows = [(11, "late"), (12, "new"), (13, "")]
    df = create_df(spark, "n int, code string", *old_rows, *new_rows)
    is_new, target = F.col("n") > 10, str(tmp_path)
    layout = copy_table(make_stored_table(df.filter(~is_new)), target, ["code"])
    files_before = read_tree(tmp_path / "code=kept")
    outcomes_df = refresh_partitions(make_stored_table(df), target, is_new, ["code"])
    expected = {"kept": "kept", "late": "replaced", None: "replaced", "new": "added"}
    assert dict(to_sorted_tuples(outcomes_df)) == expected
    refresh_partitions(make_stored_table(df), target, is_new, ["code"])
    assert to_sorted_tuples(
        read_table(spark, target, layout, df.schema).rows, "n"
    ) == to_sorted_tuples(df, "n")
    assert read_tree(tmp_path / "code=kept") == files_before


def test_refresh_prunes_unchanged_source_partitions(spark, tmp_path):
    source = str(tmp_path / "source")
    target = str(tmp_path / "target")
    df = create_df(spark, "n int, day int", (1, 1), (2, 2), (3, None))
    layout = copy_table(make_stored_table(df), source, ["day"])
    copy_table(make_stored_table(df.filter("day = 1")), target, ["day"])
    # Add a synthetic corrupt file so that reading this partition would fail.
    make_tree(tmp_path / "source", {"/day=1/torn.parquet": b"PAR1"})
    table = read_table(spark, source, layout, df.schema)
    refresh_partitions(table, target, ~F.col("day").eqNullSafe(1))
    assert to_sorted_tuples(
        read_table(spark, target, layout, df.schema).rows
    ) == to_sorted_tuples(df)


def test_copy_distributes_unsplittable_source_across_writers(spark, tmp_path):
    df = spark.range(0, 100, 1, 1).withColumn("notes", F.create_map("id", "id"))
    copy_table(make_stored_table(df), str(tmp_path), writers=3)
    assert len(list(tmp_path.glob("*.parquet"))) == 3
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path))) == to_sorted_tuples(df)
