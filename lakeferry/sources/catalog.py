"""Read table metadata from a workspace's catalog and execute DDL against it."""

from __future__ import annotations

import itertools
import json
import logging
import re
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

from lakeferry.functions import providers
from lakeferry.functions.ddl import STRING_OR_COMMENT, sql_string
from lakeferry.functions.names import IDENTIFIER, sql_name
from lakeferry.functions.paths import find_enclosing_folder
from lakeferry.functions.status import UNKNOWN_PROVIDER
from lakeferry.scratch import new_scratch_path
from lakeferry.sources import hadoop
from lakeferry.sources.mounts import MOUNTED_BUCKETS, Mounts, normalize_address
from lakeferry.sources.statements import execute
from lakeferry.sources.tables import (
    BucketSpec,
    TableLayout,
    RegisteredPartitions,
    StoredTable,
)

logger = logging.getLogger(__name__)

# Section headings in DESCRIBE TABLE EXTENDED output, and the placeholder for redacted values.
PARTITIONS_HEADING = "# Partition Information"
PARTITION_COLUMNS_HEADING = "# col_name"
DETAILS_HEADING = "# Detailed Table Information"
REDACTED = "*********(redacted)"

_NAME_PART = f"(?:{IDENTIFIER}|(?:`[^`]*`)+)"
_CREATE_DATABASE = re.compile(f"CREATE SCHEMA IF NOT EXISTS ({_NAME_PART})")
_DDL_TARGET_NAME = re.compile(
    rf"(?:CREATE|ALTER) (?:TABLE|VIEW) (?:IF NOT EXISTS )?(?:{_NAME_PART}\.)?({_NAME_PART})\.({_NAME_PART})"
)
_DOTTED_NAME = re.compile(
    rf"{STRING_OR_COMMENT}|(?:{_NAME_PART}\.)?({_NAME_PART})\.({_NAME_PART})|{_NAME_PART}"
)
_UNRESOLVED_RELATION = re.compile(
    r"^[ :+-]*'UnresolvedRelation \[(.*?)\], ", re.MULTILINE
)
_LOCATION_CLAUSE = re.compile(r"^LOCATION '((?:[^'\\]|\\.)*)'", re.MULTILINE)


def _unquote_identifier(piece: str) -> str:
    return piece[1:-1].replace("``", "`") if piece.startswith("`") else piece


@dataclass(frozen=True)
class TableDescription:
    """The ``DESCRIBE TABLE EXTENDED`` output for one table."""

    lines: list[Row]

    def _section(self, heading: str) -> list[Row]:
        rest = list(
            itertools.dropwhile(lambda line: line.col_name != heading, self.lines)
        )[1:]
        return list(
            itertools.takewhile(lambda line: line.col_name[:1] not in ("", "#"), rest)
        )

    def detail(self, label: str) -> str | None:
        """Return a table detail such as ``Provider``, ignoring data columns with the same name."""
        details = self._section(DETAILS_HEADING)
        return next(
            (line.data_type for line in details if line.col_name == label), None
        )

    def partition_columns(self) -> tuple[str, ...]:
        """Return the partition column names in order."""
        return tuple(line.col_name for line in self._section(PARTITION_COLUMNS_HEADING))

    def buckets(self) -> BucketSpec | None:
        """Return the bucket spec, or None if the table is not bucketed."""
        num_buckets = self.detail("Num Buckets")
        columns, sort_columns = (
            tuple(
                map(
                    _unquote_identifier,
                    re.findall(_NAME_PART, self.detail(label) or ""),
                )
            )
            for label in ("Bucket Columns", "Sort Columns")
        )
        return (
            BucketSpec(int(num_buckets), columns, sort_columns) if num_buckets else None
        )


def _rewrite_locations(statement: str, transform: Callable[[str], str]) -> str:
    def rewrite_clause(clause: re.Match) -> str:
        return "LOCATION " + sql_string(transform(re.sub(r"\\(.)", r"\1", clause[1])))

    return _LOCATION_CLAUSE.sub(rewrite_clause, statement)


def _escape_string_literals(ddl: str, values: Iterable[str | None]) -> str:
    """Re-escape the string literals for ``values`` in ``SHOW CREATE TABLE`` output.

    Spark escapes only quotes in this output, so an option such as ``escape = '\\'`` would fail
    to parse and ``nullValue = '\\N'`` would silently change.
    """
    replacements = {
        "'" + value.replace("'", r"\'") + "'": sql_string(value)
        for value in values
        if value and re.search(r"[\\'\r\n]", value)
    }
    if not replacements:
        return ddl
    pattern = "|".join(map(re.escape, sorted(replacements, key=len, reverse=True)))
    return re.sub(pattern, lambda match: replacements[match[0]], ddl)


@dataclass(frozen=True)
class Catalog:
    """The session catalog, scoped to one workspace.

    ``database_prefix`` is prepended to every database name. Together with ``Mounts(root=...)``
    it isolates a job's databases and storage, so that a migration can be rehearsed alongside
    the real tables. Logs and scripts always use the unprefixed names and logical locations.
    """

    spark: SparkSession
    mounts: Mounts = field(default_factory=Mounts)
    database_prefix: str = ""

    @classmethod
    def for_rehearsal(
        cls, spark: SparkSession, mounts: Mounts | None = None
    ) -> Catalog:
        """Create an empty, isolated catalog backed by ``mounts`` or a new scratch folder."""
        mounts = mounts or Mounts(MOUNTED_BUCKETS, new_scratch_path(spark, "rehearsal"))
        return cls(spark, mounts, f"r{uuid.uuid4().hex[:12]}_")

    def name(self, database: str, *table: str) -> str:
        """Return the prefixed, quoted identifier of a database or table."""
        return sql_name(self.database_prefix + database, *table)

    def create_database(self, database: str) -> None:
        """Create ``database`` if it does not exist."""
        name = self.name(database)
        if self.spark.catalog.databaseExists(name):
            return
        statement = f"CREATE SCHEMA IF NOT EXISTS {name}"
        if self.mounts.root:
            folder = self.mounts.resolve(
                f"/warehouse/{self.database_prefix}{database}.db"
            )
            statement += f" LOCATION {sql_string(folder)}"
        execute(self.spark, statement)

    def databases(self) -> list[str]:
        """List the unprefixed names of this workspace's databases."""
        names = (
            _unquote_identifier(row[0])
            for row in self.spark.sql("SHOW DATABASES").collect()
        )
        prefix = self.database_prefix.lower()
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def tables(self, database: str) -> list[str]:
        """List the names of the tables and permanent views in ``database``."""
        rows = self.spark.sql(f"SHOW TABLES IN {self.name(database)}").collect()
        return [row.tableName for row in rows if not row.isTemporary]

    def table_names(
        self, databases: Sequence[str] | None = None
    ) -> Iterator[tuple[str, str]]:
        """Yield the tables and views in ``databases`` (default: all), one database at a time."""
        for database in databases or self.databases():
            yield from ((database, table) for table in self.tables(database))

    def has_table(self, database: str, table: str) -> bool:
        """Return whether the table or view exists."""
        return self.spark.catalog.tableExists(self.name(database, table))

    def table(self, database: str, table: str) -> DataFrame:
        """Read a table by name."""
        return self.spark.table(self.name(database, table))

    def describe(self, database: str, table: str) -> TableDescription:
        """Return the extended description of a table or view."""
        name = self.name(database, table)
        return TableDescription(
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
        )

    def settings(self, database: str, table: str) -> dict:
        """Return a file-based table's exact options, properties, comment and other metadata."""
        name = self.name(database, table)
        return json.loads(
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").collect()[0][0]
        )

    def definition(
        self, database: str, table: str, description: TableDescription
    ) -> str:
        """Return the CREATE statement for a table or view, escaped so that it round-trips."""
        name = self.name(database, table)
        try:
            ddl = self.spark.sql(f"SHOW CREATE TABLE {name}").collect()[0][0]
        except AnalysisException:
            if providers.route_of(description.detail("Provider")) != providers.DELTA:
                raise
            # Not every engine supports SHOW CREATE TABLE for Delta. The Delta transaction log
            # holds the rest of the definition.
            return (
                f"CREATE TABLE {sql_name(database, table)}\nUSING {providers.DELTA}\n"
            )
        values = [
            description.detail("Comment"),
            *(line.comment for line in description.lines),
        ]
        if "\nOPTIONS (" in ddl or "\nTBLPROPERTIES (" in ddl:
            values += [
                row.value
                for row in self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
            ]
        if REDACTED in ddl:
            logger.warning(
                "%s has hidden settings; set them again at the destination", name
            )
        start, end = _DDL_TARGET_NAME.match(ddl).span(1)
        db_identifier = (
            database
            if database.isascii() and database.isidentifier()
            else sql_name(database)
        )
        suffix = _escape_string_literals(ddl[end:], values)
        return ddl[:start] + db_identifier + _rewrite_locations(suffix, self._address)

    def stored_table(
        self, database: str, table: str, description: TableDescription
    ) -> StoredTable:
        """Return a table's data with its storage format, options, partitioning and bucketing."""
        route = providers.route_of(description.detail("Provider"))
        if route == providers.UNKNOWN:
            raise ValueError(UNKNOWN_PROVIDER)
        options = {}
        if route != providers.DELTA and description.detail("Storage Properties"):
            options = self.settings(database, table)["storage_properties"]
        layout = TableLayout(
            route,
            {key: value for key, value in options.items() if key.lower() != "path"},
            description.partition_columns(),
            description.buckets(),
        )
        partitions = None
        if (
            layout.partition_columns
            and description.detail("Partition Provider") == "Catalog"
        ):
            name = self.database_prefix + database, table
            partitions = RegisteredPartitions(
                self.spark, *name, layout.partition_columns
            )
        location = description.detail("Location")
        return StoredTable(self.table(database, table), location, layout, partitions)

    def run(self, statement: str) -> None:
        """Execute one script statement, applying this workspace's database prefix and mounts."""
        if match := _CREATE_DATABASE.fullmatch(statement):
            self.create_database(_unquote_identifier(match[1]))
            return
        execute(
            self.spark,
            _rewrite_locations(self._with_own_name(statement), self.mounts.resolve),
        )

    def names_read(self, statement: str) -> set[tuple[str, str]]:
        """Parse a statement and return the lowercase (database, table) pairs that it reads."""
        plan = self.spark._jsparkSession.sessionState().sqlParser().parsePlan(statement)
        names = (
            relation.lower().split(", ")
            for relation in _UNRESOLVED_RELATION.findall(plan.treeString())
        )
        return {(name[-2], name[-1]) for name in names if len(name) > 1}

    def create_view(
        self,
        database: str,
        view: str,
        definition: str,
        dependencies: Collection[tuple[str, str]],
    ) -> None:
        """Create a view if it does not exist, resolving its ``dependencies`` in this workspace."""

        def rewrite_reference(match: re.Match) -> str:
            name = match[1] and tuple(
                _unquote_identifier(part).lower() for part in match.groups()
            )
            return self.name(*name) if name in dependencies else match[0]

        target_match = _DDL_TARGET_NAME.match(definition)
        if not (target_match and definition.startswith("CREATE VIEW")):
            raise ValueError("the definition doesn't create a view")
        body = definition[target_match.end() :]
        query = (
            _DOTTED_NAME.sub(rewrite_reference, body) if self.database_prefix else body
        )
        self.create_database(database)
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.name(database, view)}{query}")
        if self.describe(database, view).detail("Type") != "VIEW":
            raise ValueError("the name is taken by a table")

    def recover_partitions(self, database: str, table: str) -> None:
        """Sync a table's partition metadata with storage. A new table reads as empty until then."""
        self.spark.sql(f"REPAIR TABLE {self.name(database, table)} SYNC PARTITIONS")

    def _with_own_name(self, statement: str) -> str:
        """Prefix and quote the target table or view of a CREATE or ALTER statement."""
        if match := _DDL_TARGET_NAME.match(statement):
            name = self.name(*map(_unquote_identifier, match.groups()))
            return statement[: match.start(1)] + name + statement[match.end() :]
        if self.database_prefix:
            # EXPLAIN lets Spark raise its own syntax error without executing the statement.
            self.spark.sql(f"EXPLAIN {statement}")
            raise ValueError(
                f"can't confine this statement to prefixed databases: {statement}"
            )
        return statement

    def _address(self, location: str) -> str:
        """Map a physical location to its mount path, or return it unchanged if not mounted."""
        mount_points = {
            hadoop.qualify_path(self.spark, folder): normalize_address(mount_point)
            for mount_point, folder in self.mounts.points.items()
        }
        folder = find_enclosing_folder(location, mount_points)
        return (
            mount_points[folder] + location.removeprefix(folder) if folder else location
        )
