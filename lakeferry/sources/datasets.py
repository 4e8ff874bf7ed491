"""Load an inventory's Parquet datasets and build small DataFrames from local rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeferry import schemas


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of the inventory dataset ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an inventory dataset, using its declared schema if it has one."""
    reader = (
        spark.read.schema(schemas.SCHEMAS_BY_TABLE[name])
        if name in schemas.SCHEMAS_BY_TABLE
        else spark.read
    )
    return reader.parquet(dataset_path(data_dir, name))


def load_datasets(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several inventory datasets."""
    return [load(spark, data_dir, name) for name in names]


def create_local_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a bounded batch of rows, filling missing columns with null."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )
