"""Read and write CSV manifests that map tables to their target locations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.names import get_name_part
from lakeferry.scratch import checkpoint
from lakeferry.sources.files import SPLIT_BYTES, read_file_splits
from lakeferry.sources.listing import list_folder

# Maps each manifest column to its CSV header name.
HEADER_BY_COLUMN = {"full_name": "name", "new_location": "newLocation"}

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_QUOTED_FIELD = '"(?:[^"]++|"")*+"'


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a manifest from a file or a folder of part files, matching columns by header name.

    Part files with mismatched headers cause an error; use :func:`read_manifest_files` for those.
    """
    csv_df = spark.read.options(**_CSV_OPTIONS, enforceSchema="false").csv(path)
    header_lookup = {header.lower(): header for header in csv_df.columns}
    missing = [
        header
        for header in HEADER_BY_COLUMN.values()
        if header.lower() not in header_lookup
    ]
    if missing:
        raise ValueError(f"the manifest {path} has no column {' or '.join(missing)}")
    return csv_df.select(
        *(
            csv_df[header_lookup[header.lower()]].alias(column)
            for column, header in HEADER_BY_COLUMN.items()
        )
    )


def write_manifest(
    entries_df: DataFrame, path: str, one_per: str | None = None
) -> None:
    """Write ``entries_df`` as a new manifest, optionally partitioned by the ``one_per`` column."""
    partition_columns = [one_per] if one_per else []
    csv_df = entries_df.select(
        *(F.col(column).alias(header) for column, header in HEADER_BY_COLUMN.items()),
        *partition_columns,
    )
    csv_df.hint("rebalance", *partition_columns).write.options(
        **_CSV_OPTIONS
    ).partitionBy(partition_columns).csv(path)


def _parse_csv_fields(line: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.rlike(rf"\A{_QUOTED_FIELD}\z"), unescaped).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_QUOTED_FIELD}|[^,]*+),")
    )
    return F.transform(fields, unquote)


def _decode_body() -> Column:
    return F.try_validate_utf8(F.col("body").cast("string"))


def _parse_headers(splits_df: DataFrame) -> DataFrame:
    """Return each file's column positions, and whether it is valid UTF-8 and has both columns."""
    first_line = F.regexp_extract(_decode_body(), r"(?s)\A\uFEFF?(.*?)(?:\r?\n|\z)", 1)
    files_df = splits_df.groupBy("file_path").agg(
        F.max(F.when(F.col("offset") == 0, F.lower(first_line))).alias("header"),
        F.bool_and(_decode_body().isNotNull()).alias("is_text"),
    )
    header_names = _parse_csv_fields(F.col("header"))
    positions_df = files_df.withColumns(
        {
            column: F.array_position(header_names, header.lower()).cast("int")
            for column, header in HEADER_BY_COLUMN.items()
        }
    )
    header_ok = F.col("is_text") & (F.least(*HEADER_BY_COLUMN) > 0)
    return positions_df.select(
        "file_path", *HEADER_BY_COLUMN, header_ok.alias("header_ok")
    )


def _entries(splits_df: DataFrame) -> DataFrame:
    """Parse manifest entries from splits that include the columns from :func:`_parse_headers`."""
    is_first_split = F.col("offset") == 0
    text = F.when(
        is_first_split, F.regexp_replace(_decode_body(), r"\A[^\n]*+", "")
    ).otherwise(_decode_body())
    records = F.array_remove(F.split(text, r"\r?\n"), "")
    lines = F.when(F.col("header_ok"), records).when(
        is_first_split, F.array(F.lit(None))
    )
    lines_df = splits_df.select(
        "file_path", *HEADER_BY_COLUMN, "header_ok", F.explode(lines).alias("line")
    )
    full_name, target_location = (
        F.get("fields", F.col(column) - 1) for column in HEADER_BY_COLUMN
    )
    return lines_df.withColumn("fields", _parse_csv_fields(F.col("line"))).select(
        "file_path",
        get_name_part(full_name, 1).alias("source_database"),
        get_name_part(full_name, 2).alias("source_table"),
        F.nullif(target_location, F.lit("")).alias("target_location"),
        "header_ok",
    )


def read_manifest_files(
    spark: SparkSession, root: str, folder: str = "", piece_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the ``.csv`` files directly in ``folder`` under ``root``, each using its own header.

    A file that is empty, isn't UTF-8 or lacks a column yields one row with ``header_ok`` false.
    Files are read in splits of about ``piece_bytes``, once to validate them and once to parse
    entries, so large files are read in parallel and their contents are never shuffled.
    """
    folder_path = root.rstrip("/") + folder
    listing = list_folder(spark, folder_path).filter(
        F.col("file_path").endswith(".csv")
    )
    headers_df = _parse_headers(read_file_splits(listing, folder_path, piece_bytes))
    files_df = checkpoint(listing.join(headers_df, "file_path"))
    entries_df = _entries(read_file_splits(files_df, folder_path, piece_bytes))
    return entries_df.withColumn("file_path", F.concat(F.lit(folder), "file_path"))
