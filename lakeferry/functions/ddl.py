"""Parse and rewrite table DDL in the catalog's output format, which has one clause per line.

Patterns are anchored to the start of a line so they don't match keywords inside comments.
Possessive quantifiers avoid a regex stack overflow on DDL with thousands of columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeferry.functions.names import IDENTIFIER, quoted
from lakeferry.functions.providers import DELTA

_NAME_PART = f"(?:{IDENTIFIER}|`[^`]+`)"
_TABLE_NAME = rf"(?:{_NAME_PART}\.)?({_NAME_PART}\.{_NAME_PART}) \("
_LOCATION_LINE = "(?md)^LOCATION '.*"
_STATEMENT = (
    r"""(?s)(?:[^;'"`]++"""
    r"""|'(?:[^'\\]++|\\.?)*+'?"""
    r"""|"(?:[^"\\]++|\\.?)*+"?"""
    r"""|`[^`]*+`?)++"""
)
# Matches string literals and comments, whose contents must not be parsed as SQL.
STRING_OR_COMMENT = (
    r"""'(?:[^'\\]++|\\[\s\S])*+'|"(?:[^"\\]++|\\[\s\S])*+"|--[^\n]*+|/\*[\s\S]*?\*/"""
)


def _extract_all(text: Column, pattern: str, group: int = 1) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), group)


def _extract_at_line_starts(text: Column, pattern: str) -> Column:
    """Extract the first capture group of each match at the start of a line.

    Prepending a newline gives the pattern a literal prefix, which is much faster to search for
    than an anchor.
    """
    return _extract_all(F.concat(F.lit("\n"), text), rf"(?md)\n{pattern}")


def string_literal(value: Column) -> Column:
    """Format ``value`` as a single-quoted SQL string literal."""
    return F.concat(F.lit("'"), F.regexp_replace(value, r"[\\']", r"\\$0"), F.lit("'"))


def unescape_string_literal(escaped: Column) -> Column:
    """Reverse the escaping of :func:`string_literal`, given the text between the quotes."""
    return F.regexp_replace(escaped, r"\\(.)", "$1")


def sql_string(value: str) -> str:
    """Format a Python string as a single-quoted SQL literal with line breaks escaped."""
    escapes = {"\\": r"\\", "'": r"\'", "\n": r"\n", "\r": r"\r"}
    return "'" + value.translate(str.maketrans(escapes)) + "'"


def is_table(ddl: Column) -> Column:
    """Return whether ``ddl`` defines a table."""
    return ddl.startswith("CREATE TABLE")


def is_view(ddl: Column) -> Column:
    """Return whether ``ddl`` defines a view."""
    return ddl.startswith("CREATE VIEW")


def build_destination_script(
    ddl: Column, database: Column, table: Column, location: Column
) -> Column:
    """Build an idempotent script that recreates the table defined by ``ddl`` at ``location``.

    Properties are set in a separate statement because formats that store them alongside the data
    reject a ``CREATE TABLE`` whose properties differ from the stored ones.
    """
    location_clause = F.concat(F.lit("LOCATION "), string_literal(location))
    create_sql = F.regexp_replace(ddl, r"\ACREATE TABLE", "CREATE TABLE IF NOT EXISTS")
    has_location = ddl.contains("\nLOCATION '")
    alter_sql = F.format_string(
        "\n%s;\nALTER TABLE %s.%s SET TBLPROPERTIES (",
        F.when(has_location, "").otherwise(location_clause),
        quoted(database),
        quoted(table),
    )
    body = F.replace(create_sql, F.lit("\nTBLPROPERTIES ("), alter_sql)
    body_with_location = (
        F.when(
            has_location,
            F.call_function(
                "array_join", F.split(body, _LOCATION_LINE), location_clause
            ),
        )
        .when(ddl.contains("\nTBLPROPERTIES ("), body)
        .otherwise(F.concat(body, location_clause))
    )
    return F.concat(
        F.lit("CREATE SCHEMA IF NOT EXISTS "),
        quoted(database),
        F.lit(";\n"),
        body_with_location,
    )


def rejoin_options_clause(script: Column) -> Column:
    """Remove the semicolon that legacy writers inserted before the ``OPTIONS`` clause."""
    return F.replace(script, F.lit(";\nOPTIONS ("), F.lit("\nOPTIONS ("))


def statements(script: Column) -> Column:
    """Split ``script`` on unquoted semicolons and return the non-blank statements in order."""
    raw_statements = _extract_all(script, _STATEMENT, 0)
    stripped = F.transform(
        raw_statements, lambda statement: F.btrim(statement, F.lit(" \t\r\n"))
    )
    return F.array_remove(stripped, "")


def created_name(script: Column) -> Column:
    """Extract the raw ``db.table`` of the first table a destination script creates, or null."""
    names = _extract_at_line_starts(
        script, f"CREATE TABLE IF NOT EXISTS (?:{_TABLE_NAME})?"
    )
    return F.nullif(F.get(names, 0), F.lit(""))


def extract_table_names(text: Column) -> Column:
    """Extract the raw ``db.table`` of every table defined in a dump."""
    return _extract_at_line_starts(
        text, f"CREATE TABLE (?:IF NOT EXISTS )?{_TABLE_NAME}"
    )


def unquote_name_part(name: Column, position: int) -> Column:
    """Extract the database (1) or table (2) from a raw ``db.table`` and strip its backticks."""
    return F.btrim(
        F.regexp_extract(name, rf"({_NAME_PART})\.({_NAME_PART})", position), F.lit("`")
    )


def extract_location(script: Column) -> Column:
    """Extract the raw path from the first ``LOCATION`` line, or null if there is none."""
    return F.get(_extract_at_line_starts(script, "LOCATION '(.*)';?$"), 0)


def extract_location_clauses(text: Column) -> Column:
    """Extract every ``LOCATION '...'`` that starts a line, ignoring case and spacing."""
    return _extract_at_line_starts(text, r"(?i)(LOCATION +'[^'\n]*+')")


def has_using_clause(script: Column) -> Column:
    """Return whether the script has a ``USING`` line, which implies a complete column list."""
    return script.startswith("USING ") | script.contains("\nUSING ")


def extract_column_names(script: Column) -> Column:
    """Extract the raw column names that precede the ``USING`` line."""
    column_list = F.substring_index(F.concat(F.lit("\n"), script), "\nUSING ", 1)
    return _extract_at_line_starts(column_list, r"  ([^ \n]++)")


def extract_provider(script: Column) -> Column:
    """Extract the lowercase provider from the first ``USING`` line, or an empty string."""
    return F.lower(F.regexp_extract(script, r"\nUSING ([^\s;]+)", 1))


def needs_partition_recovery(script: Column) -> Column:
    """Return whether the table is partitioned and relies on the catalog to track partitions."""
    return script.contains("\nPARTITIONED BY (") & (extract_provider(script) != DELTA)


def names_read(view_ddl: Column) -> Column:
    """Extract the distinct lowercase ``db.table`` names after ``FROM`` or ``JOIN`` in a view."""
    matches = _extract_all(
        view_ddl, rf"(?i)\b(?:FROM|JOIN)\s+({IDENTIFIER}\.{IDENTIFIER})"
    )
    return F.array_distinct(F.transform(matches, lambda name: F.lower(name)))


def extract_table_references(statement: Column) -> Column:
    """Extract each distinct ``a.b`` outside strings and comments, lowercased and unquoted."""
    matches = _extract_all(
        statement,
        rf"{STRING_OR_COMMENT}|(?:{_NAME_PART}\.)?({_NAME_PART}\.{_NAME_PART})|{_NAME_PART}",
    )
    names = F.transform(matches, lambda name: F.lower(F.replace(name, F.lit("`"))))
    return F.array_remove(F.array_distinct(names), "")
