"""Tests for the errors raised when executing catalog SQL statements."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, ParseException
from lakeferry.jobs.pool import format_error

# These statements are synthetic test data and intentionally invalid.
INVALID_STATEMENTS = {
    "CREATE TABLE {} (id INT) USING absent": Py4JJavaError,
    "CREATE TABLE {} (\n  id INT COMMENT 'größe \\\\ 😀',": ParseException,
    "CREATE TABLE {} (id INT, id INT) USING csv": AnalysisException,
    "CREATE TABLE {} USING csv AS SELECT :unbound AS id": AnalysisException,
    "ALTER TABLE {} SET TBLPROPERTIES ('k' = 'v')": AnalysisException,
}


@pytest.mark.parametrize(("statement", "kind"), INVALID_STATEMENTS.items())
def test_catalog_run_consistently_raises_same_error_as_spark_sql(
    spark, catalog, statement, kind
):
    catalog.create_database("d")
    with pytest.raises(kind) as expected:
        spark.sql(statement.format(catalog.name("d", "t")))
    for _ in range(2):
        with pytest.raises(kind) as actual:
            catalog.run(statement.format("d.t"))
        assert actual.type is expected.type
        assert format_error(actual.value) == format_error(expected.value)
