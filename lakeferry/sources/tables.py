"""Tables represented by their data and storage layout."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from lakeferry.functions import providers
from lakeferry.functions.ddl import sql_string
from lakeferry.functions.names import sql_name
from lakeferry.sources import hadoop


@dataclass(frozen=True)
class BucketSpec:
    """A table's bucket count, bucketing columns and sort columns."""

    count: int
    columns: tuple[str, ...]
    sort_columns: tuple[str, ...] = ()


@dataclass(frozen=True)
class TableLayout:
    """Storage properties that a copy must preserve to stay compatible with the table's DDL."""

    format: str = providers.PARQUET
    options: Mapping[str, str] = field(default_factory=dict)
    partition_columns: tuple[str, ...] = ()
    buckets: BucketSpec | None = None


@dataclass(frozen=True)
class RegisteredPartitions:
    """Table partitions tracked in the catalog rather than discovered from the folder layout."""

    spark: SparkSession
    database: str
    table: str
    columns: tuple[str, ...]

    def folders(self) -> DataFrame:
        """Return each partition's default ``folder``, relative to the table location."""
        partitions_df = self.spark.sql(
            f"SHOW PARTITIONS {sql_name(self.database, self.table)}"
        )
        return partitions_df.select(F.concat(F.lit("/"), "partition").alias("folder"))

    def lie_in(self, root: str) -> bool:
        """Return whether all partitions use default folders under ``root``, not custom locations."""
        return hadoop.has_default_partition_locations(
            self.spark, self.database, self.table, self.columns, root
        )


@dataclass(frozen=True)
class StoredTable:
    """A table's ``rows``, with their storage ``location`` and ``layout``."""

    rows: DataFrame
    location: str
    layout: TableLayout = field(default_factory=TableLayout)
    partitions: RegisteredPartitions | None = None


def read_table(
    spark: SparkSession,
    location: str,
    layout: TableLayout | None = None,
    schema: StructType | None = None,
) -> StoredTable:
    """Read the table stored in the folder ``location``.

    Without a ``schema``, the schemas of all files are merged. Partition values keep their type
    (``01`` stays a string) only with an explicit schema.
    """
    layout = layout or TableLayout()
    reader = spark.read.format(layout.format).options(**layout.options)
    if schema is None:
        reader = reader.option("mergeSchema", "true")
    elif layout.format != providers.DELTA:
        reader = reader.schema(schema)
    return StoredTable(reader.load(location), location, layout)


def _format_column_list(columns: tuple[str, ...]) -> str:
    return f"({', '.join(map(sql_name, columns))})"


def _format_sql_type(data_type: DataType) -> str:
    """Format a data type as SQL, quoting nested field names."""
    return (
        StructType()
        .add("column", data_type)
        .toNullable()
        .toDDL()
        .removeprefix("column ")
    )


def build_table_ddl(
    database: str, table: str, schema: StructType, layout: TableLayout
) -> str:
    """Build a ``CREATE TABLE`` statement for a table that has no catalog-generated DDL."""
    columns = ",\n".join(
        f"  {sql_name(f.name)} {_format_sql_type(f.dataType)}" for f in schema
    )
    lines = [
        f"CREATE TABLE {sql_name(database, table)} (\n{columns})",
        f"USING {layout.format}",
    ]
    if layout.options:
        options = (
            f"  {sql_string(key)} = {sql_string(value)}"
            for key, value in layout.options.items()
        )
        lines.append("OPTIONS (\n" + ",\n".join(options) + ")")
    if layout.partition_columns:
        lines.append(f"PARTITIONED BY {_format_column_list(layout.partition_columns)}")
    if buckets := layout.buckets:
        lines.append(f"CLUSTERED BY {_format_column_list(buckets.columns)}")
        if buckets.sort_columns:
            lines.append(f"SORTED BY {_format_column_list(buckets.sort_columns)}")
        lines.append(f"INTO {buckets.count} BUCKETS")
    return "\n".join(lines) + "\n"


def rename_table_in_ddl(ddl: str, database: str, table: str) -> str:
    """Replace the table name in catalog-generated DDL, which has the name on its first line."""
    first_line, _, rest = ddl.partition("\n")
    opening_paren = " (" if first_line.endswith(" (") else ""
    return f"CREATE TABLE {sql_name(database, table)}{opening_paren}\n{rest}"
