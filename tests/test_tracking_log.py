"""Tests that the tracking log retains its records across appends, overwrites and interruptions."""

import os

import pytest

from lakeferry import schemas
from lakeferry.operators.history import bootstrap_worklist, parse_exclusions, reconcile
from lakeferry.plans.cutover import overwritten_copies
from lakeferry.sources.datasets import create_local_df
from tests.support import timestamp_at_minute, record, to_sorted_tuples

LOG_TABLE_ARGS = ("migration", "log", "/log")


def records(spark, *rows):
    return create_local_df(spark, rows, schemas.TRACKING_LOG)


def test_reconcile_is_idempotent(spark):
    log_df = records(
        spark,
        record("d.t", 1, 5, ddl="new", reason="success"),
        record("d.t", 1, 0, ddl="old"),
        record((None, "t"), -1, 0),
    )
    outcomes_df = records(
        spark,
        record("d.t", 2, 1, reason="no"),
        record("d.t", 3, 2),
        record((None, "t"), 3, 9),
    )
    reconciled_df = reconcile(log_df, outcomes_df)
    assert to_sorted_tuples(
        reconciled_df, "ddl", "status_code", "reason", "logged_at"
    ) == [
        ("new", 3, "success", timestamp_at_minute(2)),
        (None, -1, None, timestamp_at_minute(0)),
    ]
    assert to_sorted_tuples(reconcile(reconciled_df, outcomes_df)) == to_sorted_tuples(
        reconciled_df
    )


def test_exclusion_must_match_both_database_and_table(spark):
    log_df = records(
        spark, *(record(name, 1, 0, ddl="x") for name in ("a.x", "a.y", "b.x"))
    )
    assert to_sorted_tuples(
        bootstrap_worklist(log_df, " a.x , b.y"), "db_name", "table_name"
    ) == [
        ("a", "y"),
        ("b", "x"),
    ]
    assert bootstrap_worklist(log_df, " ").count() == 3


@pytest.mark.parametrize("text", ["a", "a.b.c", "a.b,", ".b", "a.b;c.d"])
def test_malformed_exclusions_are_rejected(text):
    with pytest.raises(ValueError, match="database.table"):
        parse_exclusions(text)


def test_copy_is_overwritten_by_later_copy_to_same_or_parent_path(spark):
    def make_copy_record(table, minutes, target):
        return record(f"d.{table}", 1, minutes, target_location=target)

    log_df = records(
        spark,
        make_copy_record("same", 1, "/a/"),
        make_copy_record("inner", 2, "/a/x"),
        make_copy_record("beside", 2, "/ab"),
        make_copy_record("again", 2, "/a/y"),
        make_copy_record("outer", 3, "/a"),
        make_copy_record("again", 4, "/a/y"),
    )
    overwritten = to_sorted_tuples(
        overwritten_copies(log_df), "table_name", "overwritten_by", "overwritten_at"
    )
    assert overwritten == [
        ("inner", "d.outer", timestamp_at_minute(3)),
        ("same", "d.outer", timestamp_at_minute(3)),
    ]
