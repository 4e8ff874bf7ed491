"""Parse, validate and quote database and table names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

TABLE_KEY = ["db_name", "table_name"]
IDENTIFIER = "[A-Za-z0-9_]+"
CLONE_NAME_FORMAT = "clone_%s_%s"


def get_name_part(full_name: Column, position: int) -> Column:
    """Return the dot-separated part at 1-based ``position``, or null if missing or empty."""
    padded = F.concat(full_name, F.lit("." * position))
    prefix = F.substring_index(padded, ".", position)
    return F.nullif(F.substring_index(prefix, ".", -1), F.lit(""))


def qualified_table_name() -> Column:
    """Return ``db.table`` for the current row."""
    return F.concat("db_name", F.lit("."), "table_name")


def lowercase_table_key() -> list[Column]:
    """Lowercase the table key columns to match the catalog's case-insensitive comparison."""
    return [F.lower(name).alias(name) for name in TABLE_KEY]


def clone_name() -> Column:
    """Return the name of the current row's clone in the log database."""
    return F.format_string(CLONE_NAME_FORMAT, *TABLE_KEY)


def is_identifier(name: Column) -> Column:
    """Return whether ``name`` contains only ASCII letters, digits and underscores."""
    return name.rlike(rf"\A{IDENTIFIER}\z")


def quoted(name: Column) -> Column:
    """Quote ``name`` with backticks unless it is a plain identifier."""
    escaped = F.replace(name, F.lit("`"), F.lit("``"))
    return F.when(is_identifier(name), name).otherwise(
        F.concat(F.lit("`"), escaped, F.lit("`"))
    )


def sql_name(*pieces: str) -> str:
    """Build a qualified SQL name. Every part is quoted because it could parse as a number."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in pieces)


def require_identifier(name: str, label: str) -> str:
    """Return ``name``, or raise ``ValueError`` if it isn't a plain identifier."""
    if not re.fullmatch(IDENTIFIER, name):
        raise ValueError(
            f"{label} must be ASCII letters, digits and underscores, not {name!r}"
        )
    return name
