"""Inspect and rewrite DDL dumps, given as one row per file with its binary content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions import ddl
from lakeferry.functions.names import TABLE_KEY
from lakeferry.functions.paths import file_name, storage_root

# The LOCATION prefix for workspace storage (DBFS) and its default replacement.
OLD_LOCATION = "LOCATION 'dbfs:/"
NEW_LOCATION = "LOCATION 'newLoc:/"

# Outcomes in order of precedence: a file gets the first that applies to any of its chunks.
SKIPPED = "skipped"
UNREADABLE = "unreadable"
REWRITTEN = "rewritten"
UNCHANGED = "unchanged"


def _is_hidden() -> Column:
    return file_name(F.col("file_path")).startswith(".")


def _decode_readable_files(files: DataFrame) -> DataFrame:
    text = F.col("body").cast("string")
    readable_files = files.filter(~_is_hidden() & F.is_valid_utf8(text))
    return readable_files.select("file_path", text.alias("text"))


def rewrite_dumps(files: DataFrame, search_text: str, replacement: str) -> DataFrame:
    """Replace the literal ``search_text`` in each ``body``; add ``outcome`` and ``replacements``.

    Dotfiles are marked ``skipped`` and files with invalid UTF-8 are marked ``unreadable``.
    In both cases the content is left unchanged.
    """
    if not search_text:
        raise ValueError("the text to find must not be empty")
    text = F.col("body").cast("string")
    outcome = (
        F.when(_is_hidden(), SKIPPED)
        .when(~F.is_valid_utf8(text), UNREADABLE)
        .when(text.contains(search_text), REWRITTEN)
        .otherwise(UNCHANGED)
    )
    is_rewritten = F.col("outcome") == REWRITTEN
    matched_bytes = F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit(search_text))
    )
    occurrences = (matched_bytes / len(search_text.encode())).cast("int")
    new_body = F.replace(text, F.lit(search_text), F.lit(replacement)).cast("binary")
    return files.withColumn("outcome", outcome).withColumns(
        {
            "replacements": F.when(is_rewritten, occurrences).otherwise(0),
            "body": F.when(is_rewritten, new_body).otherwise(F.col("body")),
        }
    )


def aggregate_file_outcomes(chunks: DataFrame) -> DataFrame:
    """Aggregate the per-chunk results of :func:`rewrite_dumps` into one row per file."""
    candidate_outcomes = [
        F.when(F.bool_or(F.col("outcome") == outcome), outcome)
        for outcome in (SKIPPED, UNREADABLE, REWRITTEN, UNCHANGED)
    ]
    outcome = F.coalesce(*candidate_outcomes)
    replacements = F.when(outcome == REWRITTEN, F.sum("replacements")).otherwise(0)
    return chunks.groupBy("file_path").agg(
        outcome.alias("outcome"),
        replacements.cast("int").alias("replacements"),
        F.max("error").alias("error"),
    )


def build_dump_fragments(definitions: DataFrame) -> DataFrame:
    """Serialize each definition as a binary fragment of its database's dump file."""
    statement = F.concat(F.rtrim("ddl", F.lit("\n")), F.lit(";\n"))
    return definitions.filter(F.col("ddl").isNotNull()).select(
        F.format_string("/%s.sql", "db_name").alias("file_path"),
        "table_name",
        statement.cast("binary").alias("body"),
    )


def parse_dump_definitions(chunks: DataFrame) -> DataFrame:
    """Parse each table's ``ddl`` and ``location`` from dumps split at statement boundaries.

    Tables are deduplicated, keeping the last definition by file path and position. Unreadable
    input or an unparseable table name produces a row with only the error message in ``flaw``.
    """
    text = F.try_validate_utf8(F.col("body").cast("string"))
    statement = F.col("statement")
    statements = chunks.filter(~_is_hidden()).select(
        "file_path",
        "offset",
        F.coalesce("error", F.when(text.isNull(), "it isn't UTF-8")).alias("error"),
        F.posexplode_outer(ddl.statements(text)).alias("place", "statement"),
    )
    ddl_body = F.regexp_extract(
        statement, r"(?ms)^CREATE TABLE (?:IF NOT EXISTS )?(.*)", 1
    )
    definition = F.concat(
        F.lit("CREATE TABLE "), F.nullif(ddl_body, F.lit("")), F.lit("\n")
    )
    name = F.get(ddl.extract_table_names(F.col("ddl")), 0)
    error_message = F.coalesce("error", F.lit("a definition names no table"))
    error = F.when(name.isNull(), F.concat_ws(": ", "file_path", error_message)).alias(
        "flaw"
    )
    database, table = (F.lower(ddl.unquote_name_part(name, part)) for part in (1, 2))
    location = F.when(
        F.isnull("flaw"),
        ddl.unescape_string_literal(ddl.extract_location(F.col("ddl"))),
    )
    return (
        statements.withColumn("ddl", definition)
        .filter(F.isnotnull("ddl") | F.isnotnull("error"))
        .groupBy(database.alias("db_name"), table.alias("table_name"), error)
        .agg(F.max_by("ddl", F.struct("file_path", "offset", "place")).alias("ddl"))
        .withColumn("location", location)
    )


def summarize_dumped_tables(files: DataFrame, definitions: DataFrame) -> DataFrame:
    """Report how often and where each dumped table is defined, and whether it is in the catalog."""
    names = _decode_readable_files(files).select(
        "file_path", F.explode(ddl.extract_table_names(F.col("text"))).alias("name")
    )
    database, table = (
        F.lower(ddl.unquote_name_part(F.col("name"), part)) for part in (1, 2)
    )
    return (
        names.groupBy(database.alias("db_name"), table.alias("table_name"))
        .agg(
            F.count("*").alias("definition_count"),
            F.count_distinct("file_path").alias("file_count"),
            F.min("file_path").alias("first_file"),
        )
        .join(
            definitions.select(*TABLE_KEY, F.lit(True).alias("in_catalog")),
            TABLE_KEY,
            "left",
        )
        .fillna(False, ["in_catalog"])
    )


def summarize_dumped_locations(
    files: DataFrame, search_text: str = OLD_LOCATION
) -> DataFrame:
    """Count the dumps' LOCATION clauses per storage root, and those starting with ``search_text``."""
    clauses = _decode_readable_files(files).select(
        "file_path",
        F.explode(ddl.extract_location_clauses(F.col("text"))).alias("clause"),
    )
    location = F.split_part("clause", F.lit("'"), F.lit(2))
    return clauses.groupBy(storage_root(location).alias("storage_root")).agg(
        F.count("*").alias("clause_count"),
        F.count_distinct("file_path").alias("file_count"),
        F.count_if(F.col("clause").startswith(search_text)).alias("replaceable_count"),
    )
