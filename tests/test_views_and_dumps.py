"""Tests for recreating views and restoring tables from DDL dumps."""

from lakeferry.jobs.restore import migrate_via_dumps, restore_tables
from lakeferry.sources.catalog import Catalog
from lakeferry.sources.mounts import Mounts
from tests.support import make_tree, read_tree, to_sorted_tuples

VIEWS = {
    "top": ("AS SELECT sum(n) AS n FROM V.`Middle`, shop.t AS other(m)", "created"),
    "middle": (
        "AS SELECT n FROM v.`2023` WHERE n IN (SELECT n FROM SHOP.T)",
        "created",
    ),
    "2023": (
        "(n) COMMENT 'FROM v.top; x' TBLPROPERTIES ('k' = 'v') AS -- JOIN shop.gone\n"
        "WITH own AS (SELECT * FROM `shop`.`t`) SELECT n FROM own WHERE 'shop.t' LIKE 's%'",
        "created",
    ),
    "alias": ("AS SELECT v.lookalike AS n FROM shop.t AS v(lookalike)", "created"),
    "lookalike": ("AS SELECT n FROM v.alias", "created"),
    "waiting": ("AS SELECT n FROM shop.late", "blocked"),
    "behind": ("AS SELECT n FROM v.waiting", "blocked"),
    "hen": ("AS SELECT n FROM v.egg", "blocked"),
    "egg": ("AS SELECT n FROM v.hen", "blocked"),
    "both": ("AS SELECT dropped FROM shop.t UNION SELECT n FROM shop.gone", "blocked"),
    "bare": ("AS SELECT n FROM nowhere", "blocked"),
    "stale": ("AS SELECT dropped FROM shop.t", "failed"),
    "after_stale": ("AS SELECT * FROM v.stale", "blocked"),
    "torn": ("AS SELECT n FROM shop.gone WHERE n IN ('", "failed"),
    "unprinted": (None, "failed"),
}


def test_restores_external_tables_of_any_format_from_dumps(spark, tmp_path):
    old_root = str(tmp_path / "old")
    new_root = str(tmp_path / "new")
    mounts = Mounts(
        root=str(tmp_path), points={"dbfs:/": old_root, "newLoc:/": new_root}
    )
    source, destination = (Catalog.for_rehearsal(spark, mounts) for _ in range(2))
    source.create_database("shop")
    tables = {
        "events": f"json PARTITIONED BY (code) COMMENT 'a;\\nb' LOCATION '{old_root}/data/it\\'s'",
        "2023": f"csv OPTIONS (sep ';') LOCATION '{old_root}/data/2023' TBLPROPERTIES ('k' = 'v')",
        "managed": "parquet",
    }
    for table, clauses in tables.items():
        table_name = source.name("shop", table)
        spark.sql(f"CREATE TABLE {table_name} (n INT, code STRING) USING {clauses}")
        spark.sql(f"INSERT INTO {table_name} VALUES (1, '01'), (2, NULL)")
    files_before = read_tree(f"{old_root}/data")

    for _ in range(2):
        outcomes_df = migrate_via_dumps(
            source, destination, "dbfs:/", "newLoc:/", ["/data"], "newLoc:/work"
        )
        assert to_sorted_tuples(
            outcomes_df, "table_name", "outcome", "new_location"
        ) == [
            ("2023", "restored", "newLoc:/data/2023"),
            ("events", "restored", "newLoc:/data/it's"),
            ("managed", "no_location", None),
        ]
    assert read_tree(f"{old_root}/data") == files_before
    for table in sorted(destination.tables("shop")):
        df = destination.table("shop", table)
        assert to_sorted_tuples(df) == [(1, "01"), (2, None)]
        assert all("/new/data/" in path for path in df.inputFiles())
    assert destination.settings("shop", "events")["comment"] == "a;\nb"
    assert destination.settings("shop", "2023")["table_properties"] == {"k": "v"}


def test_restore_continues_after_corrupt_dump_or_invalid_ddl(catalog, tmp_path):
    def build_ddl(table_name, provider, location):
        ddl = f"CREATE TABLE {table_name} (\n  n INT)\nUSING {provider}\nLOCATION '{location}';\n"
        return ddl.encode()

    # The malformed files are synthetic test data.
    dumps = {
        "/_a.sql": build_ddl("d.twice", "csv", "/first")
        + build_ddl("d.odd", "absent", "/o"),
        "/b.sql": b"-- newer\n"
        + build_ddl("D.`Twice`", "csv", "/second")
        + b"CREATE TABLE (",
        "/.b.swp": build_ddl("d.hidden", "csv", "/h"),
        "/latin.sql": b"\xf6",
        "/empty.sql": b"",
    }
    outcomes_df = restore_tables(catalog, make_tree(tmp_path, dumps))
    assert to_sorted_tuples(outcomes_df, "table_name", "outcome", "new_location") == [
        ("odd", "failed", None),
        ("twice", "restored", "/second"),
        *[(None, "failed", None)] * 2,
    ]
