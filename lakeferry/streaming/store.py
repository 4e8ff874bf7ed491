"""A keyed Parquet table that a stream upserts into."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry import schemas
from lakeferry.sources.datasets import create_local_df
from lakeferry.sources.versions import Versions

SNAPSHOT_INTERVAL_BATCHES = 20


class KeyedTable:
    """A merge-on-read table that returns the row with the highest batch ID for each key.

    Each batch writes only its own rows, to a folder named by its batch ID, so write cost doesn't
    grow with the table. Reads deduplicate by key, so replaying a batch after a restart is
    idempotent. Changes are periodically compacted into a snapshot to keep reads fast.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = SNAPSHOT_INTERVAL_BATCHES,
    ):
        self._spark = spark
        self._schema = f"{schema}, batch_id bigint"
        self._columns = schemas.column_names(schema)
        self._keys = list(keys)
        self._snapshot_every = snapshot_every
        self._changes = Versions(spark, folder, "changes")
        self._snapshots = Versions(spark, folder, "snapshot")

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch, which must contain at most one row per key."""
        batch_id_col = F.lit(batch_id).cast("bigint").alias("batch_id")
        self._changes.write(
            batch_df.select(*self._columns, batch_id_col), batch_id, "append"
        )
        is_snapshot_due = (batch_id + 1) % self._snapshot_every == 0
        if is_snapshot_due and not self._snapshots.is_complete(batch_id):
            self._snapshots.write(
                self.read().select("*", batch_id_col), batch_id, "append"
            )

    def read(self) -> DataFrame:
        """Read the table as of the last fully written batch."""
        snapshot_id = self._snapshots.latest()
        newer_batch_ids = (
            n for n in self._changes.started() if snapshot_id is None or n > snapshot_id
        )
        paths = [
            self._changes.path(n)
            for n in newer_batch_ids
            if self._changes.is_complete(n)
        ]
        if snapshot_id is not None:
            paths.append(self._snapshots.path(snapshot_id))
        if not paths:
            return create_local_df(self._spark, [], self._schema).select(self._columns)
        value_struct = F.struct(
            *(name for name in self._columns if name not in self._keys)
        )
        return (
            self._spark.read.schema(self._schema)
            .parquet(*paths)
            .groupBy(self._keys)
            .agg(F.max_by(value_struct, "batch_id").alias("newest"))
            .select(*self._keys, "newest.*")
            .select(self._columns)
        )
