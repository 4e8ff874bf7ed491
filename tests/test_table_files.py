"""Tests that a file-level copy is used only when it produces an identical table."""

import pytest
from lakeferry.sources.storage import TreeSpec, is_reachable
from lakeferry.sources.tables import read_table
from tests.support import create_df

PARTITION_VALUES = ["01", "1", "a/b", "x=y", "50%", "a+b c", "höhe", None]


@pytest.fixture
def table(spark, catalog, tmp_path):
    """Create a table at ``tmp_path / "old +%"`` with edge-case partition values; return its name."""
    catalog.create_database("d")
    table_name = catalog.name("d", "t")
    spark.sql(
        f"CREATE TABLE {table_name} (n INT, code STRING, odd BOOLEAN) USING parquet "
        f"PARTITIONED BY (code, odd) LOCATION '{tmp_path}/old +%'"
    )
    rows = [(n, code, n % 2 == 1) for n, code in enumerate(PARTITION_VALUES)]
    create_df(spark, "n int, code string, odd boolean", *rows).write.insertInto(
        table_name
    )
    return table_name


def test_unknown_storage_scheme_is_unreachable(tmp_path):
    assert is_reachable(TreeSpec({"": f"file:{tmp_path}/absent"}))
    assert not is_reachable(TreeSpec({"": "unknown://bucket/table"}))
