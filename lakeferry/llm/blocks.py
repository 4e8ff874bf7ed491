"""Partition documents into blocks of a few megabytes and join corpus-wide counts to their keys.

Several operators need the corpus-wide count of each n-gram in a text. One row per n-gram would
shuffle ten times the size of the text. Instead, each block pre-aggregates its keys and sends each
hash partition one row holding a sorted, compressed run of them. The partition sums the runs into
its shard of the count table, joins each run to that shard, and returns only the counts. Even a hot
key reaches its partition only once per block.

Blocks are assigned by a hash of ``doc_id`` and sorted, so they are deterministic across retries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeferry.llm.arrays import (
    strings_to_buffers,
    dense_ranks,
    lengths_to_offsets,
    run_start_mask,
    buffers_to_strings,
)
from lakeferry.llm.documents import select_texts
from lakeferry.scratch import collect_aggregates

BLOCK_BYTES = 4 << 20
ROW_BYTES = 32
FINGERPRINT_BITS = 44
MAX_FAN_OUT = 1 << 14

_PACKED_DOCS_SCHEMA = "block long, doc_ids binary, lengths binary, texts binary"
_PARTIAL_COUNTS_SCHEMA = "shard long, block long, keys binary, counts binary"
_JOINED_COUNTS_SCHEMA = "block long, shard long, counts binary"

Columns = Sequence[np.ndarray | pa.Array | list]


class Block(NamedTuple):
    """The documents of one block, sorted by ``doc_id`` and then by text."""

    number: int
    doc_ids: np.ndarray
    texts: pa.Array


def table_maker(schema: str) -> Callable[[Columns], pa.Table]:
    """Return a function that tasks use to build an Arrow table from columns in ``schema`` order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def make_table(columns: Columns) -> pa.Table:
        return pa.table([*columns] or [[]] * len(arrow_schema), schema=arrow_schema)

    return make_table


def _pack(values: np.ndarray) -> bytes:
    """Compress 64-bit integers, split into byte planes because the high bytes have low entropy."""
    values = values.astype("<u8")
    width = (int(values.max(initial=1)).bit_length() + 7) // 8
    planes = values.view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width]) + zstandard.compress(np.ascontiguousarray(planes), 1)


def _unpack(packed: pa.BinaryScalar) -> np.ndarray:
    packed = packed.as_py()
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for position, plane in enumerate(planes):
        values[:, position] = plane
    return values.view("<i8").ravel()


def _unpack_all(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *map(_unpack, column)])


def _iter_runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    bounds = [*np.flatnonzero(run_start_mask(values)).tolist(), len(values)]
    return (
        (int(values[start]), slice(start, stop)) for start, stop in pairwise(bounds)
    )


def _open(packed: pa.Table) -> Block:
    data = b"".join(
        zstandard.decompress(texts.as_buffer()) for texts in packed["texts"]
    )
    offsets = lengths_to_offsets(_unpack_all(packed["lengths"]))
    texts = buffers_to_strings(
        np.frombuffer(data, np.uint8), offsets, pa.large_string()
    )
    docs = pa.record_batch({"doc_id": _unpack_all(packed["doc_ids"]), "text": texts})
    docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return Block(packed["block"][0].as_py(), docs["doc_id"].to_numpy(), docs["text"])


@dataclass(frozen=True)
class BlockedCorpus:
    """A corpus hash-partitioned into ``count`` blocks. All uses in a query share one shuffle."""

    parcels: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> BlockedCorpus:
        """Measure ``docs``, partition them into blocks of about ``block_bytes`` and compress."""
        texts = select_texts(docs)
        make_table = table_maker(_PACKED_DOCS_SCHEMA)
        size = (
            collect_aggregates(
                texts, size=F.sum(F.octet_length("text") + ROW_BYTES)
            ).size
            or 0
        )
        n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_blocks = max(math.ceil(size / block_bytes), n_partitions)

        def pack_docs(block_id: int, docs: pa.RecordBatch) -> tuple:
            data, offsets = strings_to_buffers(docs["text"])
            doc_ids = _pack(docs["doc_id"].to_numpy())
            lengths = _pack(np.diff(offsets))
            return block_id, doc_ids, lengths, zstandard.compress(data, 1)

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                runs = _iter_runs(batch["block"].to_numpy())
                packed_rows = [
                    pack_docs(block_id, batch[rows]) for block_id, rows in runs
                ]
                yield from make_table([*zip(*packed_rows)]).to_batches()

        blocked = texts.withColumn(
            "block", F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks))
        )
        packed = blocked.sortWithinPartitions("block").mapInArrow(
            pack_batches, _PACKED_DOCS_SCHEMA
        )
        return cls(packed.repartition(n_partitions, "block"), n_blocks)

    def map(self, func: Callable[[Block], Columns], schema: str) -> DataFrame:
        """Apply ``func`` to each block and return the resulting rows."""
        make_table = table_maker(schema)
        by_block = self.parcels.groupBy("block")
        return by_block.applyInArrow(
            lambda packed: make_table(func(_open(packed))), schema
        )

    def map_with(
        self, other: DataFrame, func: Callable[[Block, pa.Table], Columns], schema: str
    ) -> DataFrame:
        """Cogroup with ``other`` on ``block`` and apply ``func`` to each block and its rows."""
        make_table = table_maker(schema)
        cogrouped = self.parcels.groupBy("block").cogroup(other.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda packed, rows: make_table(func(_open(packed), rows)), schema
        )


def _partition_counts(
    source_id: int,
    keys: np.ndarray,
    counts: np.ndarray,
    target_shards: range,
    key_span: int,
) -> Columns:
    """Range-partition sorted ``keys`` into one run per target, relative to its range's start."""
    buckets = keys // np.uint64(key_span)
    local_keys = (keys - buckets * np.uint64(key_span)).view(np.int64)
    rows = [
        (
            target_shards[bucket],
            source_id,
            _pack(np.diff(local_keys[run], prepend=0)),
            _pack(counts[run]),
        )
        for bucket, run in _iter_runs(buckets)
    ]
    return [*zip(*rows)]


def _merge_partial_counts(
    rows: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct keys, their summed counts, and each row's indices into those keys."""
    runs = [np.cumsum(_unpack(keys)) for keys in rows["keys"]]
    counts = [
        _unpack(counts) if counts.is_valid else np.zeros_like(keys)
        for keys, counts in zip(runs, rows["counts"])
    ]
    keys = np.concatenate(runs)
    key_indices = dense_ranks(keys)
    sums = np.bincount(key_indices, np.concatenate(counts))
    distinct_keys = np.empty(len(sums), np.uint64)
    distinct_keys[key_indices] = keys
    return (
        distinct_keys,
        sums,
        np.split(key_indices, np.cumsum([len(run) for run in runs])[:-1]),
    )


def _unpack_counts_in_key_order(joined: pa.Table) -> np.ndarray:
    return _unpack_all(joined.sort_by("shard")["counts"])


class CountTable:
    """The partitioning scheme of a count table keyed by 64-bit hash, with a shard per block.

    Within a shard, keys are identified by another ``FINGERPRINT_BITS`` bits. A shard holds about as
    many keys as a block, so the collision rate is about one key in ten million. That rate stays
    constant as the corpus grows, until all 64 bits are in use.

    No group sends or receives more than ``MAX_FAN_OUT`` runs. With more shards than that, counts
    are shuffled in several hops, each routing on one digit of the shard ID and summing by key.
    """

    def __init__(self, n_blocks: int):
        self._hops = max(math.ceil(math.log(n_blocks, MAX_FAN_OUT)), 1)
        self._fan_out = math.ceil(n_blocks ** (1 / self._hops))
        self._shards = self._fan_out**self._hops
        self._bits = min(FINGERPRINT_BITS, 64 - self._shards.bit_length())

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return hashes % np.uint64(self._shards << self._bits)

    def _sent(
        self, source_id: int, keys: np.ndarray, counts: np.ndarray, hop: int
    ) -> Columns:
        stride = self._fan_out ** (self._hops - hop)
        first_shard = source_id - source_id // stride % self._fan_out * stride
        target_shards = range(first_shard, first_shard + self._fan_out * stride, stride)
        return _partition_counts(
            source_id, keys, counts, target_shards, stride << self._bits
        )

    def partial_counts(
        self, blocks: BlockedCorpus, hash_func: Callable[[Block], np.ndarray]
    ) -> DataFrame:
        """Return each block's distinct ``keys`` and local ``counts``, with one row per shard."""

        def count_keys(block: Block) -> Columns:
            keys, counts = np.unique(self._keys(hash_func(block)), return_counts=True)
            return self._sent(block.number, keys, counts, hop=1)

        return blocks.map(count_keys, _PARTIAL_COUNTS_SCHEMA)

    def join(self, partial_counts: DataFrame, hop: int = 1) -> DataFrame:
        """Aggregate ``partial_counts`` into the count table and look up each row's keys in it.

        Rows with null ``counts`` are lookup-only. Rows with a null ``block`` contribute counts but
        produce no output.
        """
        make_partial = table_maker(_PARTIAL_COUNTS_SCHEMA)
        make_joined = table_maker(_JOINED_COUNTS_SCHEMA)

        def merge_and_forward(rows: pa.Table) -> pa.Table:
            keys, sums, _ = _merge_partial_counts(rows)
            return make_partial(
                self._sent(rows["shard"][0].as_py(), keys, sums, hop + 1)
            )

        def lookup_counts(rows: pa.Table, joined: pa.Table | None) -> pa.Table:
            _, sums, key_indices = _merge_partial_counts(rows)
            totals = sums if joined is None else _unpack_counts_in_key_order(joined)
            counts = [_pack(totals[indices]) for indices in key_indices]
            return make_joined([rows["block"], rows["shard"], counts]).drop_null()

        by_shard = partial_counts.groupBy("shard")
        if hop == self._hops:
            return by_shard.applyInArrow(
                lambda rows: lookup_counts(rows, None), _JOINED_COUNTS_SCHEMA
            )
        totals_df = self.join(
            by_shard.applyInArrow(merge_and_forward, _PARTIAL_COUNTS_SCHEMA), hop + 1
        )
        return by_shard.cogroup(totals_df.groupBy("block")).applyInArrow(
            lookup_counts, _JOINED_COUNTS_SCHEMA
        )

    def read(
        self, hashes: np.ndarray, joined: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the block-local key index and the total count for each of a block's ``hashes``."""
        key_indices = dense_ranks(self._keys(hashes))
        return key_indices, _unpack_counts_in_key_order(joined)[key_indices]
