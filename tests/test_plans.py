"""Check physical query plans for properties needed to scale to large tables."""

import contextlib
import io
import re

import pytest

from lakeferry.commands import inventory_queries
from tests.support import get_sample_inventory_dir

QUERIES = inventory_queries()
JOIN_QUERIES = [
    "validate_manifest",
    "discover_partitions",
    "schema_drift",
    "overwritten_copies",
    "source_cleanup_list",
    "table_storage_sizes",
    "orphan_folders",
    "stuck_tables",
    "forecast_completion",
    "daily_status_backlog",
]


def get_query_plan(spark, query_name: str) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        QUERIES[query_name](spark, get_sample_inventory_dir("sf0.001")).explain(
            "formatted"
        )
    return stdout.getvalue()


@pytest.mark.parametrize("name", JOIN_QUERIES)
def test_queries_use_equi_joins_without_forced_broadcast(spark, configure, name):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|Python", get_query_plan(spark, name)
    )


@pytest.mark.parametrize(
    "name",
    ["status_by_database", "migration_progress", "stuck_tables", "source_cleanup_list"],
)
def test_unused_log_text_columns_are_pruned(spark, name):
    assert not re.search(r"ReadSchema: .*\b(ddl|reason):", get_query_plan(spark, name))


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("bootstrap_worklist", r"In\(status,"),
        ("migration_progress", r"GreaterThan\(logged_at,"),
        ("orphan_folders", r"In\(col_name,"),
        ("duplicate_files", r"StringStartsWith\(file_path,"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, name, condition):
    assert re.search(f"PushedFilters: .*{condition}", get_query_plan(spark, name))


@pytest.mark.parametrize(
    "name", ["latest_table_state", "bootstrap_worklist", "classify_failures"]
)
def test_partial_aggregation_precedes_single_shuffle(spark, name):
    plan = get_query_plan(spark, name)
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    assert "partial_max" in plan and "Window" not in plan
