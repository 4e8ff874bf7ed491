"""Pack tokenized documents into training sequences with harmonic bin packing (Lee and Lee, 1985).

A chunk is in size class k if k chunks of its length fit in a sequence but k + 1 do not, and a
class-k sequence holds exactly k chunks. Size classes and partitions are independent, so each task
packs its documents in a streaming pass with one open sequence per class. No shuffle is required.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeferry.llm.arrays import release_memory, slice_texts
from lakeferry.llm.documents import select_texts
from lakeferry.llm.tokenizer import ID_TYPE, TextEncoder

SEQUENCES_SCHEMA = """
    sequence_id long, size_class int, n_tokens long, ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>
"""
BATCH_TOKENS = 1 << 20
ID_BYTES = ID_TYPE.itemsize


class Chunk(NamedTuple):
    """A contiguous slice of a document's token ids."""

    doc_id: int
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def compute_chunk_lengths(
    doc_tokens: int, capacity: int, max_padding: float
) -> list[int]:
    """Compute a document's chunk lengths so that each nearly fills a slot of its size class.

    Full sequences are split off first. The remainder stays in one chunk if its slot needs at most
    ``max_padding * doc_tokens`` tokens of padding. Otherwise it is split to fill a slot of the
    next size class, and the process repeats.
    """
    n_full, remainder = divmod(doc_tokens, capacity)
    lengths = [capacity] * n_full
    while remainder:
        size_class = capacity // remainder
        within_budget = capacity // size_class - remainder <= max_padding * doc_tokens
        lengths.append(remainder if within_budget else capacity // (size_class + 1))
        remainder -= lengths[-1]
    return lengths


def _pack_first_fit(chunks: Iterable[Chunk], capacity: int) -> list[list[Chunk]]:
    sequences, free_space = [], []
    for chunk in sorted(chunks, key=lambda chunk: -chunk.length):
        index = next(
            (i for i, free in enumerate(free_space) if free >= chunk.length),
            len(free_space),
        )
        if index == len(free_space):
            sequences.append([])
            free_space.append(capacity)
        sequences[index].append(chunk)
        free_space[index] -= chunk.length
    return sequences


def pack_harmonic(
    chunks: Iterable[Chunk], capacity: int
) -> Iterator[tuple[int | None, list[Chunk]]]:
    """Pack chunks by size class and yield ``(size_class, sequence)`` pairs.

    Sequences still open at the end are repacked with first-fit decreasing and have class ``None``.
    """
    open_sequences = defaultdict(list)
    for chunk in chunks:
        size_class = capacity // chunk.length
        open_sequences[size_class].append(chunk)
        if len(open_sequences[size_class]) == size_class:
            yield size_class, open_sequences.pop(size_class)
    for sequence in _pack_first_fit(
        chain.from_iterable(open_sequences.values()), capacity
    ):
        yield None, sequence


def _build_sequence_row(
    sequence_id: int, size_class: int | None, chunks: list[Chunk]
) -> dict:
    *offsets, n_tokens = accumulate((chunk.length for chunk in chunks), initial=0)
    return {
        "sequence_id": sequence_id,
        "size_class": size_class,
        "n_tokens": n_tokens,
        "ids": b"".join(chunk.ids for chunk in chunks),
        "pieces": [(*chunk[:-1], offset) for chunk, offset in zip(chunks, offsets)],
    }


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    max_padding: float = 0.01,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one ``SEQUENCES_SCHEMA`` row per sequence. Each document is tokenized in full and
    terminated with ``end_id``, and each token belongs to exactly one chunk; null or empty text
    yields only ``end_id``. ``ids`` holds unpadded little-endian uint32 values. A larger
    ``max_padding`` allows more padding in exchange for fewer splits; at 1, only documents longer
    than ``capacity`` are split. Duplicate rows are each packed. Partitions are sorted by ``doc_id``
    and text, so a retried task produces the same sequences.
    """
    if capacity < 1 or max_padding < 0:
        raise ValueError(
            "capacity must be positive and max_padding must not be negative"
        )
    tokenizer_config = Path(tokenizer_file).read_text(encoding="utf-8")
    schema = StructType.fromDDL(SEQUENCES_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    eos_bytes = np.array([end_id], ID_TYPE).tobytes()

    def split_document(doc_id: int, ids: bytes) -> Iterator[Chunk]:
        start, doc_tokens = 0, len(ids) // ID_BYTES
        for length in compute_chunk_lengths(doc_tokens, capacity, max_padding):
            chunk_bytes = ids[start * ID_BYTES : (start + length) * ID_BYTES]
            yield Chunk(doc_id, start, length, doc_tokens, chunk_bytes)
            start += length

    def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[Chunk]:
        release_memory()
        encoder = TextEncoder(tokenizer_config)
        for batch in batches:
            for row_slice in slice_texts(batch["text"]):
                ids, offsets = encoder.encode(batch["text"][row_slice])
                for i, doc_id in enumerate(batch["doc_id"][row_slice].to_pylist()):
                    yield from split_document(
                        doc_id, ids[offsets[i] : offsets[i + 1]].tobytes() + eos_bytes
                    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            sequences = pack_harmonic(
                iter_chunks(chain([first_batch], batches)), capacity
            )
            numbered = enumerate(sequences, first_batch["worker"][0].as_py() << 32)
            rows = (
                _build_sequence_row(seq_id, *sequence) for seq_id, sequence in numbered
            )
            while batch_rows := list(islice(rows, BATCH_TOKENS // capacity + 1)):
                yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)
        release_memory()

    sorted_docs = select_texts(docs).sortWithinPartitions("doc_id", "text")
    return sorted_docs.withColumn("worker", F.spark_partition_id()).mapInArrow(
        pack_partition, schema
    )


def explode_chunks(sequences: DataFrame) -> DataFrame:
    """Explode ``sequences`` to one row per chunk, with its ``sequence_id``, position and ``ids``."""
    ids = F.substring("ids", F.col("offset") * ID_BYTES + 1, F.col("length") * ID_BYTES)
    return sequences.select("sequence_id", F.inline("pieces"), "ids").withColumn(
        "ids", ids
    )
