"""Tests for each plan, check and report, using small inventories and hand-computed results."""

import hashlib
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeferry import schemas
from lakeferry.commands import inventory_queries
from tests.support import (
    timestamp_at_minute,
    make_describe_rows,
    record,
    to_sorted_tuples,
)

MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def inventory(spark, tmp_path):
    """Provide a factory that writes tables of dict or tuple rows and returns a query assertion."""

    def assert_query(query, *expected):
        result_df = inventory_queries()[query](spark, str(tmp_path))
        assert to_sorted_tuples(result_df) == sorted(expected, key=repr), query

    def write_tables(**tables):
        for name, schema in schemas.SCHEMAS_BY_TABLE.items():
            arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
            rows = [
                row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
                for row in tables.get(name, [])
            ]
            pq.write_table(
                pa.Table.from_pylist(rows, arrow_schema), tmp_path / f"{name}.parquet"
            )
        return assert_query

    return write_tables


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_partition_discovery(inventory):
    paths = [
        "/t/a=01/b=x%2Fy+%2541/one",
        "/t/a=01/b=x%2Fy+%2541/two",
        "/t/a=__HIVE_DEFAULT_PARTITION__/b=/one",
        *(
            "/t/a=01/b=2/_SUCCESS",
            "/t/a=01/shallow",
            "/t/b=1/a=1/swapped",
            "/t/A=1/b=1/upper",
        ),
        *("/u/a=1/one", "/u/a=1/#b=2/one"),
    ]
    assert_query = inventory(
        describe_rows=[
            *make_describe_rows("d.t", ["a", "b"], ["a", "b"], Location="/t/"),
            *make_describe_rows("d.u", ["a"], ["a", "#b"], Location="/u"),
        ],
        warehouse_listing=[(path, 5) for path in paths],
    )
    assert_query(
        "table_partition_columns",
        ("d", "t", 0, "a", "string"),
        ("d", "t", 1, "b", "string"),
        ("d", "u", 0, "a", "string"),
    )
    assert_query(
        "discover_partitions",
        ("d", "t", "a=01/b=x%2Fy+%2541", ["01", "x/y+%41"], 2, 10),
        ("d", "t", "a=__HIVE_DEFAULT_PARTITION__/b=", [None, ""], 1, 5),
        ("d", "u", "a=1/#b=2", ["1", "2"], 1, 5),
    )


def test_destination_ddls_and_dumps(inventory):
    ddl_template = "CREATE TABLE d.{} (\n  n INT COMMENT 'CREATE TABLE')\nUSING csv\n"
    managed_ddl = ddl_template.format("m") + "TBLPROPERTIES (k)\n"
    external_ddl = ddl_template.format("x") + "LOCATION 'old'\n"
    assert_query = inventory(
        catalog_ddls=[
            ("d", "m", managed_ddl),
            ("d", "x", external_ddl),
            ("e", "unprinted"),
        ],
        manifest_entries=[(1, "d.m", "/it's $1"), (2, "D.X", "/a\\b"), (3, "d.x", "")],
    )
    expected_prefix = "CREATE SCHEMA IF NOT EXISTS d;\n" + ddl_template.replace(
        "TABLE d", "TABLE IF NOT EXISTS d"
    )
    managed_suffix = "LOCATION '/it\\'s $1';\nALTER TABLE d.m SET TBLPROPERTIES (k)\n"
    assert_query(
        "build_destination_ddls",
        (1, "d", "m", expected_prefix.format("m") + managed_suffix),
        (2, "d", "x", expected_prefix.format("x") + "LOCATION '/a\\\\b'\n"),
    )
    dump = f"{managed_ddl[:-1]};\n{external_ddl[:-1]};\n".encode()
    assert_query("export_ddl_dumps", ("/d.sql", 2, len(dump), sha256(dump)))


def test_logged_ddls(inventory):
    ddl = "CREATE TABLE IF NOT EXISTS c.D.`t` (\n  `Id` INT,\n  old INT)\n"
    ddl += "USING csv\nLOCATION '/t';"
    malformed_ddl = " a ';' `;`;; \"\\\";"
    assert_query = inventory(
        tracking_log=[
            *[record("d.T", 1, 0, ddl=ddl, target_location="/t")] * 2,
            record("d.T", 1, 1, ddl=ddl, target_location="/t/"),
            record("d.u", 1, 0, ddl=malformed_ddl),
            record("d.v", 1, 0, ddl="None"),
        ],
        describe_rows=[
            *make_describe_rows("d.t", ["ID", "new"]),
            *make_describe_rows("d.u"),
        ],
    )
    assert_query(
        "split_ddl_statements",
        ("d", "T", sha256(ddl.encode()), 0, ddl[:-1]),
        ("d", "u", sha256(malformed_ddl.encode()), 0, "a ';' `;`"),
        ("d", "u", sha256(malformed_ddl.encode()), 1, '"\\";'),
    )
    assert_query(
        "audit_logged_ddls",
        ("d", "T", "/t/", "D", "t", "/t", False, True),
        ("d", "u", None, None, None, None, True, True),
    )
    assert_query(
        "schema_drift", ("d", "t", "new", "added"), ("d", "t", "old", "dropped")
    )


def test_dump_files(inventory):
    # The invalid UTF-8 byte is synthetic test data.
    assert_query = inventory(
        ddl_dumps=[
            (
                "/.x/b",
                b"CREATE TABLE c.D.`t` (\nLOCATION 'dbfs:/mnt/a'\nCREATE TABLE d.t (",
            ),
            (
                "/c",
                b"CREATE TABLE IF NOT EXISTS d.t (\nlocation  'dbfs:/mnt'\nCREATE VIEW d.v (",
            ),
            (
                "/d",
                b"CREATE TABLE d.gone (\nLOCATION '/bare'\n LOCATION 'dbfs:/indented'",
            ),
            ("/.hidden", b"CREATE TABLE d.h (\nLOCATION 's3a://h'"),
            ("/latin", b"CREATE TABLE d.l (\xf6"),
        ],
        catalog_ddls=[("d", "t")],
    )
    assert_query(
        "dump_table_inventory",
        ("d", "t", 3, 2, "/.x/b", True),
        ("d", "gone", 1, 1, "/d", False),
    )
    assert_query("dump_location_report", ("dbfs:/mnt", 2, 2, 1), (None, 1, 1, 0))


def test_workspace_files(inventory):
    source_files = {
        "/apps/a": b"xy",
        "/apps/.b": b"xy",
        "/apps/c": b"xy",
        "/apps/e": None,
        "/apps-old/a": b"xy",
    }
    staged_files = {
        "/apps/a": b"xy",
        "/apps/.b": b"xz",
        "/apps/c": b"x",
        "/apps/more": b"",
        "/other": b"",
    }
    assert_query = inventory(
        source_files=[
            *((path, False, None, content) for path, content in source_files.items()),
            ("/apps/f", True),
        ],
        staged_files=[
            (f"/dbfs_migration{path}", False, None, content)
            for path, content in staged_files.items()
        ],
    )
    assert_query(
        "verify_file_copy",
        ("/apps/.b", "content_differs", 2, 2),
        ("/apps/c", "size_differs", 2, 1),
        ("/apps/e", "missing", 0, None),
        ("/apps/more", "extra", None, 0),
    )
    assert_query("duplicate_files", (sha256(b"xy"), 2, 3, "/apps/.b", 4))


def test_table_migration_state(inventory):
    assert_query = inventory(
        tracking_log=[
            record("d.t", 1, 0, ddl="first", target_location="/old"),
            record("d.t", 1, 5, ddl="second", target_location="/t"),
            record("d.t", 3, 5, target_location="/t/", reason="success"),
            record("d.accounts", 2, 1, ddl="same name"),
            record("d.blank", 1, 1, ddl="None"),
            record("d.lost", -1, 1, target_location="/l"),
            record("staging.accounts", 1, 1, ddl="excluded"),
        ],
        manifest_entries=[
            (1, "D.T", "/old/"),
            (2, "d.t", "/new"),
            (3, "d.lost", "/l"),
            (4, "d.x", "/x"),
        ],
    )
    assert_query(
        "latest_table_state",
        (
            "d",
            "t",
            3,
            "/t/",
            "success",
            timestamp_at_minute(5),
            1,
            timestamp_at_minute(0),
            3,
        ),
        (
            "d",
            "accounts",
            2,
            None,
            None,
            timestamp_at_minute(1),
            2,
            timestamp_at_minute(1),
            1,
        ),
        (
            "d",
            "blank",
            1,
            None,
            None,
            timestamp_at_minute(1),
            1,
            timestamp_at_minute(1),
            1,
        ),
        (
            "d",
            "lost",
            -1,
            "/l",
            None,
            timestamp_at_minute(1),
            -1,
            timestamp_at_minute(1),
            1,
        ),
        (
            "staging",
            "accounts",
            1,
            None,
            None,
            timestamp_at_minute(1),
            1,
            timestamp_at_minute(1),
            1,
        ),
    )
    assert_query(
        "bootstrap_worklist",
        ("d", "t", "second", timestamp_at_minute(5)),
        ("d", "accounts", "same name", timestamp_at_minute(1)),
    )
    assert_query(
        "bootstrap_worklist_broad",
        ("d", "t", "first", timestamp_at_minute(0)),
        ("d", "blank", "None", timestamp_at_minute(1)),
    )
    statuses = "bootstrapped_on_dest", "bootstrap_failed", "migrated", "unmigrated"
    assert_query(
        "status_by_database",
        *(("d", status, 1, 0.25) for status in statuses),
        ("staging", "migrated", 1, 1.0),
    )
    assert_query(
        "retry_manifest",
        (2, "d.t", "/new", "new_target"),
        (3, "d.lost", "/l", "not_copied"),
        (4, "d.x", "/x", "never_tried"),
    )


def test_progress_over_time(inventory):
    assert_query = inventory(
        manifest_entries=[
            (n, name) for n, name in enumerate(["d.a", "d.b", "d.c", "D.c", "e.z", ""])
        ],
        tracking_log=[
            record("d.a", -1, 0),
            record("d.a", 1, MINUTES_PER_DAY),
            *[record("D.B", 1, 2 * MINUTES_PER_DAY)] * 2,
        ],
    )
    assert_query("migration_progress", ("d", 4, 2, 1), ("e", 1, 0, 0), (None, 5, 2, 1))
    assert_query(
        "status_transitions",
        (None, -1, 1, 1, None),
        (None, 1, 1, 1, None),
        (-1, 1, 1, 1, 86_400.0),
    )
    assert_query("forecast_completion", ("d", 3, 2, 1.0, 1.0), ("e", 1, 0, 0.0, None))
    assert_query(
        "daily_status_backlog",
        (date(2024, 3, 31), -1, 1),
        (date(2024, 4, 1), 1, 1),
        (date(2024, 4, 2), 1, 2),
    )


def test_failure_reports(inventory):
    failure_fields = {
        "table_provider": "Delta",
        "reason": "no /a/b in 30 s\ncreateAtomicIfAbsent",
    }
    assert_query = inventory(
        tracking_log=[
            record("d.t", -1, 0, **failure_fields),
            record("d.t", 1, 1),
            *(record("d.t", 2, minute, reason="None") for minute in (2, 3, 3)),
            record("d.t", -1, 4, reason="no `x` in 5 s"),
            *[record("d.u", -1, 0, reason="unknown provider")] * 3,
        ]
    )
    assert_query(
        "classify_failures",
        ("d", "t", "plain_copy", 1, timestamp_at_minute(0), True),
        ("d", "t", "retry_bootstrap", 3, timestamp_at_minute(3), False),
        ("d", "t", "inspect", 1, timestamp_at_minute(4), False),
        ("d", "u", "unsupported", 3, timestamp_at_minute(0), False),
    )
    assert_query(
        "stuck_tables",
        ("d", "t", 3, timestamp_at_minute(2), timestamp_at_minute(4), -1),
    )
    assert_query(
        "frequent_failure_messages", ("no <name> in # s", 2), ("unknown provider", 3)
    )


def test_failure_clustering_keeps_indented_causes_and_ignores_stack_frames(inventory):
    # The error messages are synthetic test data.
    disk_error = "Job failed\n  Caused by: full disk"
    network_error = "Job failed\n  Caused by: lost the network"
    reasons = [
        disk_error + "\n\tat a.B.write(B.java:1)\n\t... 7 more",
        disk_error + '\n  File "job.py", line 3, in run\n    write()',
        network_error + "\n\tat a.C.send(C.java:2)",
    ]
    assert_query = inventory(
        tracking_log=[record("d.t", -1, n, reason=r) for n, r in enumerate(reasons)]
    )
    assert_query(
        "cluster_failure_reasons",
        (
            "job failed caused by: full disk",
            2,
            1,
            disk_error,
            timestamp_at_minute(0),
            timestamp_at_minute(1),
        ),
        (
            "job failed caused by: lost the network",
            1,
            1,
            network_error,
            timestamp_at_minute(2),
            timestamp_at_minute(2),
        ),
    )


def test_storage_before_cutover(inventory):
    locations = {
        "outer": "s://b/t/",
        "inner": "s://b/t/in",
        "done": "s://b/d",
        "empty": "s://b/e",
    }
    assert_query = inventory(
        describe_rows=[
            row
            for name, location in locations.items()
            for row in make_describe_rows(f"d.{name}", Location=location)
        ],
        warehouse_listing=[
            ("s://b/t/large", 1 << 20, timestamp_at_minute(9)),
            ("s://b/t/_log/0", 7, timestamp_at_minute(10)),
            ("s://b/t/in/f", 3, None),
            ("s://b/d/f", 2, timestamp_at_minute(5)),
            ("s://b/d_old/f", 1, timestamp_at_minute(1)),
        ],
        tracking_log=[
            record("D.Outer", 1, 5, target_location="/new/"),
            record("d.outer", 3, 6),
            record("d.inner", 1, 4, target_location="/new/in"),
            record("d.done", 1, 5, target_location="/newer"),
            record("d.done", 3, 5),
        ],
        manifest_entries=[
            (2, "d.outer", "/late"),
            (1, "d.outer", "/o"),
            (3, "d.empty", "/e"),
            (4, "d.done", ""),
        ],
    )
    assert_query(
        "table_storage_sizes",
        ("d", "outer", 1, 1 << 20, 0, 7, timestamp_at_minute(9)),
        ("d", "inner", 1, 3, 1, 0, None),
        ("d", "done", 1, 2, 1, 0, timestamp_at_minute(5)),
        ("d", "empty", 0, 0, 0, 0, None),
    )
    assert_query(
        "folder_sizes",
        ("s://b", 5, (1 << 20) + 13, 0, timestamp_at_minute(10)),
        ("s://b/t", 3, (1 << 20) + 10, 1, timestamp_at_minute(10)),
        ("s://b/t/_log", 1, 7, 1, timestamp_at_minute(10)),
        ("s://b/t/in", 1, 3, 1, None),
        ("s://b/d", 1, 2, 1, timestamp_at_minute(5)),
        ("s://b/d_old", 1, 1, 1, timestamp_at_minute(1)),
    )
    assert_query("orphan_folders", ("s://b/d_old", 1, 1, timestamp_at_minute(1)))
    assert_query(
        "stale_copies",
        ("d", "outer", timestamp_at_minute(5), 1, 1 << 20, timestamp_at_minute(9)),
    )
    assert_query("source_cleanup_list", ("s://b/d", 1, 1, 2))
    assert_query(
        "overwritten_copies",
        (
            "d",
            "inner",
            "/new/in",
            timestamp_at_minute(4),
            "d.outer",
            timestamp_at_minute(5),
        ),
    )
    assert_query(
        "balance_copy_waves",
        ("d", "outer", "/o", (1 << 20) + 7, 1),
        ("d", "empty", "/e", 0, 2),
    )


def test_view_dependencies(inventory):
    assert_query = inventory(
        catalog_ddls=[
            ("d", "t", "CREATE TABLE d.t -- FROM d.alone"),
            ("d", "alone"),
            (
                "e",
                "low",
                "CREATE VIEW e.low AS SELECT 1 from D.T JOIN\nd.gone JOIN d.t",
            ),
            ("e", "top", "CREATE VIEW e.top AS SELECT 1 FROM e.low"),
            ("e", "loop", "CREATE VIEW e.loop AS SELECT 1 FROM e.loop"),
        ],
        bootstrap_outcomes=[record("D.t", 3, 0), record("d.gone", 2, 0)],
    )
    assert_query(
        "view_creation_order",
        ("e", "low", 1, 0, 1),
        ("e", "top", 2, 1, 0),
        ("e", "loop", None, 1, 0),
    )
    assert_query(
        "blocked_views",
        ("e", "low", 2, 1, "d.gone"),
        ("e", "top", 2, 1, "d.gone"),
        ("e", "loop", 0, 0, None),
    )
    assert_query(
        "migration_groups",
        *((*name.split("."), "d.t", 3, 2) for name in ("d.t", "e.low", "e.top")),
        ("d", "alone", "d.alone", 1, 1),
        ("e", "loop", "e.loop", 1, 1),
    )


def test_similar_table_schemas(inventory):
    columns_by_table = {
        "d.a": "abcdefghi",
        "d.b": "IHGFEDCBA",
        "d.c": "abcdefghz",
        "d.far": "abcdefgxy",
    }
    assert_query = inventory(
        describe_rows=[
            *(
                row
                for name, columns in columns_by_table.items()
                for row in make_describe_rows(name, columns)
            ),
            *make_describe_rows("d.seen", "abcdefghi", Type="VIEW"),
            *make_describe_rows("d.narrow", "abcd"),
            *make_describe_rows("d.slim", "abcd"),
        ]
    )
    assert_query(
        "similar_table_schemas",
        ("d.a", "d.b", 1.0),
        ("d.a", "d.c", 0.8),
        ("d.b", "d.c", 0.8),
    )
