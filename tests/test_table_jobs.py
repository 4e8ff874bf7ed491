"""Tests for migrating, cloning and bootstrapping tables in real catalogs."""

import contextlib
import os
from pathlib import Path

import pytest
from lakeferry.jobs import bootstrap, migrate
from lakeferry.jobs.migrate import CopyRules
from lakeferry.jobs.workspace import WorkspaceMove, migrate_workspace
from lakeferry.sources.catalog import Catalog
from lakeferry.sources.mounts import MOUNTED_BUCKETS, Mounts
from tests.support import create_df, make_tree, to_sorted_tuples

LOG_TABLE_ARGS = ("migration", "log", "s3a://new/log")
TABLES = {
    "plain": r"USING parquet COMMENT 'it\'s; a \\ b\nLOCATION \'x\'' TBLPROPERTIES ('k' = 'a;\\')",
    "parted": "USING org.apache.spark.sql.parquet PARTITIONED BY (Provider)",
    "2024_text": r"USING CSV OPTIONS (header 'true', sep ';', escape '\\', nullValue '\\N', "
    "ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false')",
    "2023": "USING parquet TBLPROPERTIES ('k' = 'v')",
    "bucketed": "USING parquet CLUSTERED BY (id) SORTED BY (Type) INTO 3 BUCKETS",
}
ROWS = [(1, " a;b ", "01"), (2, "", None), (2, "", None), (3, None, "x=y/50%")]


@pytest.fixture
def source(spark, tmp_path):
    return Catalog.for_rehearsal(spark, Mounts(MOUNTED_BUCKETS, str(tmp_path)))


@pytest.fixture
def destination(spark, source):
    return Catalog.for_rehearsal(spark, source.mounts)


def create_populated_table(catalog, table, clauses="USING parquet", database="shop"):
    catalog.create_database(database)
    table_name = catalog.name(database, table)
    columns = "id INT COMMENT 'CREATE TABLE; x', Type STRING, Provider STRING"
    catalog.spark.sql(f"CREATE TABLE {table_name} ({columns}) {clauses}")
    create_df(
        catalog.spark, "id int, Type string, Provider string", *ROWS
    ).write.insertInto(table_name)


def manifest(catalog, *lines):
    path = Path(catalog.mounts.root, "manifest.csv")
    entries = (
        line if "," in line else f"shop.{line},s3a://new/{line}" for line in lines
    )
    path.write_text("\n".join(["name,newLocation", *entries]))
    return str(path)


def get_table_metadata(catalog, database, table):
    settings = catalog.settings(database, table)
    definition_keys = "columns", "provider", "comment", "table_properties"
    layout_keys = "storage_properties", "partition_columns", "num_buckets"
    return {key: settings.get(key) for key in (*definition_keys, *layout_keys)}


@pytest.mark.parametrize("rewrite", [False, True])
def test_migration_preserves_rows_and_metadata(source, destination, rewrite):
    for table, clauses in TABLES.items():
        create_populated_table(source, table, clauses)
    entries = [f"Shop.{table} ,s3a://new/it's $1 {table}/" for table in TABLES]
    options = CopyRules(rewrite=rewrite, verify=True)
    summary = migrate.migrate_tables(
        source, manifest(source, *entries), *LOG_TABLE_ARGS, rules=options
    )
    assert str(summary) == "migrated 5 out of 5 tables"
    outcomes_df = bootstrap.bootstrap_tables(destination, *LOG_TABLE_ARGS)
    assert (
        to_sorted_tuples(outcomes_df, "status", "reason")
        == [("bootstrapped_on_dest", "success")] * 5
    )
    for table in TABLES:
        dfs = [catalog.table("shop", table) for catalog in (source, destination)]
        assert to_sorted_tuples(dfs[0]) == to_sorted_tuples(dfs[1]) == ROWS
        file_names = [{Path(path).name for path in df.inputFiles()} for df in dfs]
        assert (file_names[0] != file_names[1]) == rewrite
        assert get_table_metadata(destination, "shop", table) == get_table_metadata(
            source, "shop", table
        )
        assert all(
            "/mnt/new/" in path
            for path in destination.table("shop", table).inputFiles()
        )
    counts_df = destination.table("shop", "bucketed").groupBy("id").count()
    assert to_sorted_tuples(counts_df) == [(1, 1), (2, 2), (3, 1)]
    assert destination.tables("migration") == ["log"]


EDGE_CASE_TABLES = {
    "padded": [
        "CREATE TABLE {} (c CHAR(4), v VARCHAR(9), p CHAR(3)) USING parquet PARTITIONED BY (p)",
        "INSERT INTO {} VALUES ('a', 'b ', 'x')",
    ],
    "names": [
        "CREATE TABLE {} (_metadata INT, uri STRING, `a b` INT, `c.d` INT) USING parquet "
        "PARTITIONED BY (uri, `a b`)",
        "INSERT INTO {} VALUES (1, 2, 'u', 3)",
    ],
    "typed": [
        "CREATE TABLE {} (m MAP<INT, INT>, b BINARY, at TIMESTAMP, d DECIMAL(4, 2)) USING parquet "
        "PARTITIONED BY (at, d)",
        "INSERT INTO {} VALUES (map(1, 2), x'ff', timestamp '2024-03-01 10:00:00.5', 1.5)",
    ],
    "variant": [
        "CREATE TABLE {} (v VARIANT, t STRING COLLATE UTF8_LCASE) USING parquet",
        "INSERT INTO {} SELECT parse_json('[1]'), 'Ab'",
    ],
    "evolved": [
        "CREATE TABLE {} (id INT) USING parquet",
        "INSERT INTO {} VALUES (1)",
        "ALTER TABLE {} ADD COLUMN added INT DEFAULT 5",
        "ALTER TABLE {} ALTER COLUMN added SET DEFAULT 6",
        "INSERT INTO {} (id) VALUES (2)",
    ],
    "packed": [
        "CREATE TABLE {} (id INT, note STRING) USING csv OPTIONS (compression 'gzip', sep '\t')",
        "INSERT INTO {} VALUES (1, 'a,b')",
    ],
}


def test_rerun_with_corrupt_source_preserves_existing_copy(source, tmp_path):
    create_populated_table(source, "t", f"USING parquet LOCATION '{tmp_path}/old'")
    migrate.migrate_tables(source, manifest(source, "t"), *LOG_TABLE_ARGS)
    # Add a synthetic corrupt file to the source.
    make_tree(tmp_path / "old", {"/torn.parquet": b"PAR1 torn"})
    source.spark.catalog.refreshTable(source.name("shop", "t"))
    rerun_kwargs = {"rules": CopyRules(rewrite=True), "resume": False}
    assert (
        migrate.migrate_tables(
            source, manifest(source, "t"), *LOG_TABLE_ARGS, **rerun_kwargs
        ).migrated
        == 0
    )
    assert (
        to_sorted_tuples(migrate.read_copy(source, "shop", "t", "s3a://new/t")) == ROWS
    )


@pytest.mark.parametrize("mishap", [OSError, KeyboardInterrupt])
def test_truncated_target_is_not_bootstrapped_until_recopied(
    source, destination, monkeypatch, mishap
):
    def truncate_and_fail(table, target):
        table.rows.limit(0).write.mode("overwrite").parquet(target)
        raise mishap("stopped midway")

    create_populated_table(source, "t")
    migrate.migrate_tables(source, manifest(source, "t"), *LOG_TABLE_ARGS)
    with monkeypatch.context() as patch, contextlib.suppress(KeyboardInterrupt):
        patch.setattr(migrate, "transfer_table", truncate_and_fail)
        migrate.migrate_tables(
            source, manifest(source, "t"), *LOG_TABLE_ARGS, resume=False
        )
    assert to_sorted_tuples(
        bootstrap.bootstrap_tables(destination, *LOG_TABLE_ARGS), "status_code"
    ) == [(-1,)]
    assert (
        migrate.migrate_tables(source, manifest(source, "t"), *LOG_TABLE_ARGS).migrated
        == 1
    )
    assert to_sorted_tuples(
        bootstrap.bootstrap_tables(destination, *LOG_TABLE_ARGS), "status_code"
    ) == [(3,)]
    assert to_sorted_tuples(destination.table("shop", "t")) == ROWS


def test_invalid_log_name_is_rejected_before_any_write(source, tmp_path):
    with pytest.raises(ValueError, match="log database"):
        migrate.migrate_tables(source, "unread.csv", "my-db", "log", "/log")
    assert os.listdir(tmp_path) == []


def test_bootstrap_fails_on_destination_name_conflict(spark, source, destination):
    for table in ("table", "view"):
        create_populated_table(source, table)
    create_populated_table(destination, "table")
    spark.sql(f"CREATE VIEW {destination.name('shop', 'view')} AS SELECT 1 AS id")
    migrate.migrate_tables(source, manifest(source, "table", "view"), *LOG_TABLE_ARGS)
    assert to_sorted_tuples(
        bootstrap.bootstrap_tables(destination, *LOG_TABLE_ARGS),
        "status_code",
        "reason",
    ) == [
        (2, f"the name is taken by something that isn't at s3a://new/{table}")
        for table in ("table", "view")
    ]


def test_rerun_syncs_registered_partitions(spark, source, destination):
    create_populated_table(source, "parted", TABLES["parted"])
    source_table, destination_table = (
        catalog.name("shop", "parted") for catalog in (source, destination)
    )
    for alter_clause in (
        "ADD PARTITION (Provider = 'empty')",
        "DROP PARTITION (Provider = '01')",
    ):
        spark.sql(f"ALTER TABLE {source_table} {alter_clause}")
        migrate.migrate_tables(
            source, manifest(source, "parted"), *LOG_TABLE_ARGS, resume=False
        )
        bootstrap.bootstrap_tables(destination, *LOG_TABLE_ARGS)
        assert to_sorted_tuples(spark.table(destination_table)) == to_sorted_tuples(
            spark.table(source_table)
        )
    assert spark.sql(f"SHOW PARTITIONS {destination_table}").count() == 2
