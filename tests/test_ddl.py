"""Tests for DDL parsing and rewriting, using hand-written cases."""

import pytest
from pyspark.sql import functions as F

from lakeferry.functions import ddl, paths, providers
from lakeferry.functions.names import quoted, require_identifier, sql_name
from tests.support import create_df

DDL_PREFIX = "CREATE TABLE d.t (\n  id INT COMMENT 'CREATE TABLE; LOCATION \\'x\\'')\nUSING csv\n"
REWRITTEN_DDL_PREFIX = (
    "CREATE SCHEMA IF NOT EXISTS d;\nCREATE TABLE IF NOT EXISTS" + DDL_PREFIX[12:]
)
OPTIONS = "OPTIONS (\n  'sep' = ';')\n"
PROPERTIES = "TBLPROPERTIES (\n  'k' = 'v')\n"
LOCATION_CLAUSE = r"LOCATION 's3a://b/$1\\it\'s %s'"


def apply_column_function(spark, function, *texts):
    df = create_df(spark, "text string", *((text,) for text in texts))
    return [row[0] for row in df.select(function(F.col("text"))).collect()]


@pytest.mark.parametrize(
    ("tail", "new_tail"),
    [
        ("", LOCATION_CLAUSE),
        (OPTIONS, OPTIONS + LOCATION_CLAUSE),
        ("LOCATION 'dbfs:/old'\n", LOCATION_CLAUSE + "\n"),
        (PROPERTIES, f"{LOCATION_CLAUSE};\nALTER TABLE d.`t-1` SET {PROPERTIES}"),
        (
            "LOCATION 'o'\n" + PROPERTIES,
            f"{LOCATION_CLAUSE}\n;\nALTER TABLE d.`t-1` SET {PROPERTIES}",
        ),
    ],
)
def test_destination_script_sets_location_and_preserves_comments(spark, tail, new_tail):
    def build_script(ddl_col):
        return ddl.build_destination_script(
            ddl_col, F.lit("d"), F.lit("t-1"), F.lit(r"s3a://b/$1\it's %s")
        )

    assert apply_column_function(spark, build_script, DDL_PREFIX + tail) == [
        REWRITTEN_DDL_PREFIX + new_tail
    ]


def test_statements_are_split_only_outside_quotes(spark):
    cases = {
        " a ;\r\n;b;": ["a", "b"],
        r"x 'a;\';b'; y": [r"x 'a;\';b'", "y"],
        r'"a;\\"; y': [r'"a;\\"', "y"],
        r"`a;\`; y": [r"`a;\`", "y"],
        "x; 'never; closed\\": ["x", "'never; closed\\"],
        "-- a; b": ["-- a", "b"],
        "": [],
    }
    assert apply_column_function(spark, ddl.statements, *cases) == list(cases.values())


def test_splitting_keeps_very_large_statements_intact(spark):
    wide_ddl = "CREATE TABLE t (" + ",\n".join(
        f"`c{i}` INT COMMENT 'a;\\''" for i in range(50_000)
    )
    escaped_literal = "'" + r"\;" * 200_000 + "'"
    assert apply_column_function(
        spark, ddl.statements, f"{wide_ddl};{escaped_literal}"
    ) == [[wide_ddl, escaped_literal]]


def test_created_name_uses_only_first_create_statement(spark):
    create = "CREATE TABLE IF NOT EXISTS "
    scripts = [
        f"x;\n{create}c.`a.b`.t (",
        f"{create}t (\n{create}d.t (",
        f" {create}d.t (",
    ]
    assert apply_column_function(spark, ddl.created_name, *scripts) == [
        "`a.b`.t",
        None,
        None,
    ]


def test_string_literals_round_trip(spark):
    values = ["it's", "ends in \\", 'say "x"\r\n', "$1 ;"]
    for literals in (
        apply_column_function(spark, ddl.string_literal, *values),
        map(ddl.sql_string, values),
    ):
        assert list(spark.sql("SELECT " + ", ".join(literals)).first()) == values


def test_identifiers_are_quoted_as_needed_in_scripts_and_always_in_statements(spark):
    plain = ["plain_1", "2023"]
    special = ["a-b", "a`b", "größe", "line\n"]
    assert apply_column_function(spark, quoted, *plain, *special) == [
        *plain,
        *map(sql_name, special),
    ]
    assert sql_name("2023", "a`b") == "`2023`.`a``b`"


@pytest.mark.parametrize("name", ["", "a b", "a.b", "a-b", "ä", "a\n", "a;drop"])
def test_invalid_identifiers_are_rejected(name):
    with pytest.raises(ValueError, match="the log table"):
        require_identifier(name, "the log table")


def test_provider_routing_matches_between_column_and_scalar_functions(spark):
    names = [
        "Delta",
        "org.apache.spark.sql.Parquet",
        "CSV",
        "com.x.spark.csv",
        "orc",
        "",
        None,
    ]
    routes = ["delta", "parquet", "csv", "csv", "unknown", "unknown", "unknown"]
    assert (
        apply_column_function(spark, providers.route, *names)
        == list(map(providers.route_of, names))
        == routes
    )


def test_partition_values_are_decoded_once(spark):
    encoded = ["01", "a%2Fb", "%252F", "a+b", "50%", "%zz%41", "", paths.NULL_PARTITION]
    decoded = ["01", "a/b", "%2F", "a+b", "50%", "%zzA", "", None]
    assert apply_column_function(spark, paths.partition_value, *encoded) == decoded
