"""End-to-end migration tests run through the CLI."""

import json
import uuid

import pytest

from lakeferry.cli import main
from lakeferry.operators.queries import dump_location_report, verify_file_copy
from lakeferry.streaming.log import table_state
from tests.support import (
    make_tree,
    read_tree,
    get_sample_inventory_dir,
    to_sorted_tuples,
)


@pytest.fixture
def run(spark, capsys):
    """Provide a CLI runner that returns the exit code and combined stdout and stderr."""
    return lambda *argv: (main(list(map(str, argv))), "".join(capsys.readouterr()))


def test_incremental_copy_picks_up_new_source_rows(spark, catalog, run, tmp_path):
    catalog.create_database("shop")
    table_name = catalog.name("shop", "orders")
    spark.sql(
        f"CREATE TABLE {table_name} (n INT, day STRING) USING parquet PARTITIONED BY (day)"
    )
    spark.sql(f"INSERT INTO {table_name} VALUES (1, '01'), (2, '02')")
    spark.table(table_name).write.partitionBy("day").parquet(
        str(tmp_path / "refreshed")
    )

    def run_on_orders(command, folder, *options):
        prefix_args = "--database-prefix", catalog.database_prefix
        return run(command, "shop.orders", tmp_path / folder, *options, *prefix_args)

    follow_args = "follow-table", "followed", "--progress", tmp_path / "progress"
    assert run_on_orders(*follow_args)[0] == 0
    spark.sql(f"INSERT INTO {table_name} VALUES (3, '02'), (4, '03')")
    assert run_on_orders("verify", "refreshed") == (
        1,
        "the copy lacks 2 rows and adds 0\n",
    )
    assert run_on_orders("refresh", "refreshed", "--changed", "n > 2") == (
        0,
        "1 added, 1 kept, 1 replaced\n",
    )
    assert run_on_orders(*follow_args)[0] == 0
    for folder in ("refreshed", "followed"):
        assert run_on_orders("verify", folder) == (0, "the copy is true\n")


def test_export_import_and_rewrite_dumps_commands(run, tmp_path):
    source = make_tree(tmp_path / "old", {"/sql/a.sql": b"LOCATION 'dbfs:/t'"})
    assert run("export-files", source, tmp_path / "bucket", "--root", "/sql") == (
        0,
        "1 added\n",
    )
    assert (
        run("import-files", tmp_path / "bucket", tmp_path / "new", "--root", "/sql")[0]
        == 0
    )
    rewrite_args = "rewrite-dumps", tmp_path / "new", tmp_path / "out"
    assert run(*rewrite_args, "--replacement", "LOCATION 's3a://b/") == (
        0,
        "1 rewritten\n",
    )
    assert read_tree(tmp_path / "out") == {"/sql/a.sql": b"LOCATION 's3a://b/t'"}
    assert run("export-files", tmp_path / "mistyped", tmp_path / "bucket")[0] == 2


def test_export_copies_nothing_after_follow_files(run, tmp_path):
    files = {"/apps/a b%/c": b"c", "/apps/.env": b"h", "/apps/__init__.py": b""}
    source = make_tree(tmp_path / "old", {**files, "/other": b"o"})
    staging = tmp_path / "bucket"
    mount_args = (
        "--mount-point",
        f"dbfs:/={source}",
        "--mount-point",
        f"/mnt/stage={staging}",
    )
    tree_args = "dbfs:/", "/mnt/stage", "--root", "/apps", *mount_args
    assert run("follow-files", *tree_args, "--progress", tmp_path / "progress")[0] == 0
    assert run("export-files", *tree_args) == (0, "3 kept\n")
    assert read_tree(staging / "dbfs_migration") == files


def test_clone_and_workspace_commands(spark, catalog, run, tmp_path):
    catalog.create_database("shop")
    spark.range(5).write.saveAsTable(catalog.name("shop", "orders"))
    manifest = tmp_path / "manifest.csv"
    config_path = tmp_path / "move.json"
    manifest.write_text("name,newLocation\nshop.orders,s3a://new/orders\n")
    catalog_args = (
        "--storage-root",
        tmp_path,
        "--database-prefix",
        catalog.database_prefix,
    )
    assert run("clone", manifest, "/clones", *catalog_args) == (0, "1 replica\n")

    roles = "source", "staging", "destination", "dump", "rewritten_dump"
    folders = {f"{role}_folder": make_tree(tmp_path / role, {}) for role in roles}
    log_config = {
        "log_database": "migration",
        "log_table": "log",
        "log_location": "/log",
    }
    config_path.write_text(
        json.dumps({"manifest_path": str(manifest), **log_config, **folders})
    )
    destination_prefix = f"new_{catalog.database_prefix}"
    assert (
        run(
            "workspace",
            config_path,
            *catalog_args,
            "--destination-prefix",
            destination_prefix,
        )[0]
        == 0
    )
    assert spark.table(f"{destination_prefix}shop.orders").count() == 5


def test_inventory_can_include_file_contents(spark, catalog, run, tmp_path):
    dump = b"LOCATION 'dbfs:/t'"
    files = make_tree(
        tmp_path / "old", {"/apps/a.sql": dump, "/apps/.b": b"1", "/apps/c": None}
    )
    staging = make_tree(tmp_path / "bucket", {"/dbfs_migration/apps/.b": b"2"})
    inventory_dir = tmp_path / "stock"
    tree_args = ("--files", files, "--staging", staging, "--dumps", files)
    assert (
        run(
            "inventory",
            inventory_dir,
            *tree_args,
            "--database-prefix",
            catalog.database_prefix,
        )[0]
        == 0
    )
    findings = to_sorted_tuples(
        verify_file_copy(spark, str(inventory_dir)), "file_path", "finding"
    )
    assert findings == [("/apps/.b", "content_differs"), ("/apps/a.sql", "missing")]
    assert to_sorted_tuples(dump_location_report(spark, str(inventory_dir))) == [
        ("dbfs:/t", 1, 1, 1)
    ]


def test_query_parameters_are_parsed_and_validated(run):
    query_args = (
        "query",
        "migration_progress",
        get_sample_inventory_dir("sf0.001"),
        "--set",
    )
    assert run(*query_args, "start=2000-01-01") != run(*query_args, "start=2100-01-01")
    assert run(*query_args, "end=1") == (
        2,
        "lakeferry: migration_progress takes start, not end\n",
    )
