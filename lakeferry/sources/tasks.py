"""Run file operations over the rows of a frame, exchanging Arrow batches of bounded size.

What goes wrong with a single file is text in the row's ``error`` column.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import lakeferry

BATCH_ROWS = 10_000
BATCH_BYTES = 32 << 20

# Task code travels with the task, so executors don't need the library installed.
cloudpickle.register_pickle_by_value(lakeferry)


def _batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, held_bytes = [], 0
    for row in rows:
        held.append(row)
        held_bytes += len(row.get("body") or b"")
        if len(held) >= BATCH_ROWS or held_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, held_bytes = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def map_rows(
    rows: DataFrame,
    work: Callable[[Iterator[dict]], Iterable[dict]],
    schema: StructType | str,
) -> DataFrame:
    """Stream each partition's rows, as dictionaries, through ``work``."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(struct)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(
            work(row for batch in batches for row in batch.to_pylist()), arrow_schema
        )

    return rows.mapInArrow(task, struct)


def format_error(error: OSError) -> str:
    """The text for the ``error`` column."""
    return f"{type(error).__name__}: {error}"


def enforce_no_errors(report: DataFrame) -> DataFrame:
    """``report`` minus its ``error`` column; computing it fails if any file had an error."""
    message = F.concat_ws(": ", "file_path", "error")
    return report.where(F.assert_true(F.col("error").isNull(), message).isNull()).drop(
        "error"
    )


def get_first_failure(report: DataFrame) -> str | None:
    """The path and error of one file that failed, if any did."""
    return report.agg(F.min(F.concat("file_path", F.lit(": "), "error"))).first()[0]


def require_success(report: DataFrame) -> None:
    """Raise if any file of ``report`` failed."""
    if failure := get_first_failure(report):
        raise OSError(f"couldn't copy {failure}")
