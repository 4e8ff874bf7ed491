"""Exact substring deduplication: remove long byte ranges seen earlier (Lee et al., 2022).

A global suffix sort would need a shuffle per pass, so the data is first partitioned to co-locate
equal windows. A window's *anchor* is its minimizer, the substring with the smallest hash, so equal
windows have equal anchors. Consecutive windows that share an anchor form a *segment*.

1. Count the anchors. A segment with a unique anchor has no duplicates and is not shuffled.
2. Split the segments of skewed anchors, which occur in very many contexts, by extending the anchor.
3. Shuffle the segments by anchor. A task indexes each distinct segment once, merges the
   Burrows-Wheeler transforms of its shards, and finds duplicates in the merged suffix order.
4. Join the duplicate spans back to their documents and remove them.

Hashes are only used for partitioning. Equality is checked on the bytes themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.llm import bwt
from lakeferry.llm.arrays import (
    MULTIPLIER,
    strings_to_buffers,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    buffers_to_strings,
)
from lakeferry.llm.blocks import (
    BLOCK_BYTES,
    Block,
    BlockedCorpus,
    Columns,
    CountTable,
    table_maker,
)
from lakeferry.llm.documents import settle
from lakeferry.operators.skew import skew_safe_join

DEDUPLICATED_SCHEMA = """
    doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary
"""
HASHED_AT_ONCE = 1 << 15
COPY_BATCH_SIZE = 1 << 15
INDEX_BATCH_BYTES = 1 << 18
# The top two bits of a UTF-8 continuation byte.
CONTINUATION_BITS = 0b10

# ``start`` and ``end`` are byte offsets into a block's concatenated texts; ``lead`` is the anchor's
# offset in ``content``. A row with null content is a span already known to be a duplicate.
_SEGMENTS_SCHEMA = """
    block long, start long, end long,
    doc_id long, anchor long, lead int, is_frequent boolean, content binary
"""
_SPANS_SCHEMA = "block long, start long, end long"


class Segments(NamedTuple):
    """The segments of a block: their bounds, and the offsets and hashes of their anchors."""

    starts: np.ndarray
    ends: np.ndarray
    anchor_starts: np.ndarray
    anchors: np.ndarray


def _anchor_width(width: int) -> int:
    return max(width // 3, 1)


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered length at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    combined = left >> np.uint64(29)
    combined ^= left
    combined *= MULTIPLIER
    combined += right
    return combined


def find_segments(texts: pa.Array, width: int) -> Segments:
    """Group all windows of ``texts`` into segments. Hash ties resolve to the leftmost anchor."""
    data, offsets = strings_to_buffers(texts)
    anchor_width = _anchor_width(width)
    is_window_start = np.ones(len(data), bool)
    tail_lengths = np.minimum(np.diff(offsets), width - 1)
    is_window_start[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
    local_offsets = np.arange(HASHED_AT_ONCE + width, dtype=np.uint64)
    offset_mask = np.uint64((1 << len(local_offsets).bit_length()) - 1)
    padded = np.pad(data, (0, width - 1))

    runs = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    prev_anchor_start = -1
    for base in range(0, len(data), HASHED_AT_ONCE):
        chunk = padded[base : base + HASHED_AT_ONCE + width - 1].astype(np.uint64)
        hashes = _rolling_reduce(chunk, anchor_width, _combine_hashes) * MULTIPLIER
        packed = hashes & ~offset_mask | local_offsets[: len(hashes)]
        argmins = (
            _rolling_reduce(packed, width - anchor_width + 1, np.minimum) & offset_mask
        ).view(np.int64)
        anchor_starts = np.where(
            is_window_start[base : base + len(argmins)], base + argmins, -1
        )
        run_starts = run_start_mask(anchor_starts)
        run_starts[0], prev_anchor_start = (
            anchor_starts[0] != prev_anchor_start,
            anchor_starts[-1],
        )
        run_starts = np.flatnonzero(run_starts)
        runs.append(
            (base + run_starts, anchor_starts[run_starts], hashes[argmins[run_starts]])
        )
    starts, anchor_starts, anchors = map(np.concatenate, zip(*runs))
    ends = starts + np.diff(starts, append=len(data)) + width - 1
    is_valid = anchor_starts >= 0
    return Segments(
        starts[is_valid],
        ends[is_valid],
        anchor_starts[is_valid],
        mix64(anchors[is_valid]),
    )


def _find_shared_segments(
    blocks: BlockedCorpus, width: int, max_group: int
) -> DataFrame:
    """Return segments with a non-unique anchor, with content deduplicated per batch of a block."""
    count_table = CountTable(blocks.count)

    def extract_segments(block: Block, joined_counts: pa.Table) -> Columns:
        data, offsets = strings_to_buffers(block.texts)
        segments = find_segments(block.texts, width)
        _, counts = count_table.read(segments.anchors, joined_counts)
        starts, ends, anchor_starts, anchors = (
            column[counts > 1] for column in segments
        )
        contents = []
        for batch_start in range(0, len(starts), COPY_BATCH_SIZE):
            batch_slice = slice(batch_start, batch_start + COPY_BATCH_SIZE)
            lengths = ends[batch_slice] - starts[batch_slice]
            batch_data = data[concat_ranges(starts[batch_slice], lengths)]
            encoded = buffers_to_strings(
                batch_data, lengths_to_offsets(lengths), pa.large_binary()
            ).dictionary_encode()
            content_ids = encoded.indices.to_numpy()
            is_duplicate = ~run_start_mask(np.maximum.accumulate(content_ids))
            contents.append(
                encoded.dictionary.take(pa.array(content_ids, mask=is_duplicate))
            )
        return (
            np.full(len(starts), block.number),
            starts,
            ends,
            block.doc_ids[np.searchsorted(offsets, starts, "right") - 1],
            anchors.view(np.int64),
            (anchor_starts - starts).astype(np.int32),
            counts[counts > 1] > max_group,
            pa.chunked_array(contents, pa.large_binary()),
        )

    anchor_counts = count_table.partial_counts(
        blocks, lambda block: find_segments(block.texts, width).anchors
    )
    return blocks.map_with(
        count_table.join(anchor_counts), extract_segments, _SEGMENTS_SCHEMA
    )


def _split_segments(
    segments: DataFrame, anchor_width: int, extension: int, width: int
) -> DataFrame:
    """Split segments by extending their anchors by ``extension`` bytes.

    An anchor is extended to the left if that fits in the window, and otherwise to the right. This
    depends only on the window's own bytes, so equal windows still have equal anchors.
    """
    anchor_offset = F.col("lead")
    max_start = F.length("content") - width

    def build_subsegment(
        first_window: Column, last_window: Column, new_anchor_offset: Column
    ) -> Column:
        length = last_window - first_window + width
        overrides = {
            "start": F.col("start") + first_window,
            "end": F.col("start") + first_window + length,
            "anchor": F.xxhash64(
                F.substring("content", new_anchor_offset + 1, anchor_width + extension)
            ),
            "lead": new_anchor_offset - first_window,
            "content": F.substring("content", first_window + 1, length),
        }
        fields = (
            overrides.get(name, F.col(name)).alias(name) for name in segments.columns
        )
        return F.when(first_window <= last_window, F.struct(*fields))

    left = build_subsegment(
        F.lit(0),
        F.least(max_start, anchor_offset - extension),
        anchor_offset - extension,
    )
    right = build_subsegment(
        F.greatest(F.lit(0), anchor_offset - extension + 1), max_start, anchor_offset
    )
    return segments.select(F.inline(F.array_compact(F.array(left, right))))


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Null out ``content`` on all but its earliest occurrence, marking those rows as duplicates."""
    position = F.struct("doc_id", "start")
    earliest = segments.groupBy("content").agg(F.min(position).alias("earliest"))
    joined = skew_safe_join(segments, earliest, ["content"], "inner")
    return joined.withColumn(
        "content", F.when(position == F.col("earliest"), F.col("content"))
    )


def _split_skewed_anchors(
    segments: DataFrame, width: int, max_group: int
) -> Iterator[DataFrame]:
    """Yield DataFrames covering all input windows, with up to ``max_group`` segments per anchor."""
    anchor_width = _anchor_width(width)
    columns = segments.columns
    while not segments.isEmpty():
        deduplicated = settle(_deduplicate_segments(segments))
        sizes = deduplicated.groupBy("anchor").agg(F.count("content").alias("size"))
        with_sizes = settle(
            skew_safe_join(
                deduplicated, sizes.filter(F.col("size") > max_group), ["anchor"]
            )
        )
        extension = (width - anchor_width + 1) // 2
        needs_split = (
            F.col("content").isNotNull()
            & F.col("size").isNotNull()
            & F.lit(extension > 0)
        )
        yield with_sizes.filter(~needs_split).select(columns)
        segments = _split_segments(
            with_sizes.filter(needs_split).select(columns),
            anchor_width,
            extension,
            width,
        )
        anchor_width += extension


def _rebatch_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch anchor-sorted segments to about ``INDEX_BATCH_BYTES``, keeping anchor groups whole."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        group_starts = np.flatnonzero(run_start_mask(buffer["anchor"].to_numpy()))
        byte_offsets = lengths_to_offsets(
            pc.binary_length(buffer["content"]).to_numpy()
        )[group_starts]
        split_points = group_starts[
            run_start_mask(byte_offsets // INDEX_BATCH_BYTES)
        ].tolist()
        yield from (
            buffer[start:stop] for start, stop in zip(split_points, split_points[1:])
        )
        buffer = buffer[split_points[-1] :]
    if buffer is not None:
        yield buffer


def _find_repeats_in_batch(segments: pa.RecordBatch, width: int) -> Columns:
    """Return the spans of all windows that have an earlier occurrence in ``segments``."""
    segments = segments.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    blocks = segments["block"].to_numpy()
    starts = segments["start"].to_numpy()
    encoded = segments["content"].dictionary_encode()
    content_ids = encoded.indices.to_numpy()
    is_first = run_start_mask(np.maximum.accumulate(content_ids))
    data, offsets = strings_to_buffers(encoded.dictionary)

    repeats = bwt.find_repeated_windows(data, offsets, width)
    segment_ids = np.searchsorted(offsets, repeats, "right") - 1
    run_starts = np.flatnonzero(
        run_start_mask(repeats - np.arange(len(repeats)), segment_ids)
    )
    dup_rows = np.flatnonzero(~is_first)
    rows = np.concatenate([np.flatnonzero(is_first)[segment_ids[run_starts]], dup_rows])
    span_offsets = np.concatenate(
        [
            repeats[run_starts] - offsets[segment_ids[run_starts]],
            np.zeros_like(dup_rows),
        ]
    )
    run_lengths = np.diff(run_starts, append=len(repeats)) + width - 1
    lengths = np.concatenate([run_lengths, np.diff(offsets)[content_ids[dup_rows]]])
    return (
        blocks[rows],
        starts[rows] + span_offsets,
        starts[rows] + span_offsets + lengths,
    )


def _find_repeated_spans(
    blocks: BlockedCorpus, width: int, max_group: int
) -> DataFrame:
    shared_segments = settle(_find_shared_segments(blocks, width, max_group))
    is_skewed = F.col("is_frequent") & F.col("content").isNotNull()
    segments = shared_segments.filter(~is_skewed)
    for split_df in _split_skewed_anchors(
        shared_segments.filter(is_skewed), width, max_group
    ):
        segments = segments.union(split_df)
    make_table = table_maker(_SPANS_SCHEMA)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_anchor(batches):
            yield from make_table(_find_repeats_in_batch(batch, width)).to_batches()

    spans = (
        segments.filter(F.col("content").isNotNull())
        .select("anchor", "block", "start", "doc_id", "content")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(search_partition, _SPANS_SCHEMA)
    )
    return settle(
        spans.union(segments.filter(F.col("content").isNull()).select(spans.columns))
    )


def _align_to_char_boundaries(is_removed: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Clear the removal mask for UTF-8 characters that it only partially covers."""
    char_starts = np.flatnonzero(data >> 6 != CONTINUATION_BITS)
    return np.repeat(
        np.logical_and.reduceat(is_removed, char_starts),
        np.diff(char_starts, append=len(data)),
    )


def _remove_spans(block: Block, spans: pa.Table, as_text: bool) -> Columns:
    data, offsets = strings_to_buffers(block.texts)
    max_ends = np.zeros(len(data), np.int32)
    np.maximum.at(
        max_ends, spans["start"].to_numpy(), spans["end"].to_numpy().astype(np.int32)
    )
    is_removed = np.maximum.accumulate(max_ends) > np.arange(len(data), dtype=np.int32)
    if as_text:
        is_removed = _align_to_char_boundaries(is_removed, data)

    bounds = np.union1d(np.flatnonzero(run_start_mask(is_removed)), offsets)
    starts = bounds[:-1][is_removed[bounds[:-1]]]
    ends = bounds[1:][is_removed[bounds[:-1]]]
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    n_docs = len(block.doc_ids)
    removed_spans = pa.StructArray.from_arrays(
        [starts - offsets[doc_indices], ends - offsets[doc_indices]], ["start", "end"]
    )
    kept_lengths = np.diff(offsets) - np.bincount(
        doc_indices, ends - starts, n_docs
    ).astype(np.int64)
    return (
        block.doc_ids,
        np.diff(offsets),
        to_list_array(removed_spans, np.bincount(doc_indices, minlength=n_docs)),
        buffers_to_strings(
            data[~is_removed], lengths_to_offsets(kept_lengths), pa.large_binary()
        ),
    )


def remove_repeats(
    docs: DataFrame,
    width: int = 100,
    max_group: int = 10_000,
    block_bytes: int = BLOCK_BYTES,
    as_text: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the maximal ``removed`` spans and the ``kept`` bytes per row.

    A byte of the UTF-8 text is removed if it lies in a ``width``-byte window that also occurs
    earlier, in the same document or one with a smaller id. Occurrences may overlap, never cross
    documents, and are matched against the original input. A span boundary can fall inside a
    character, so ``kept`` is binary. Nothing is removed from texts shorter than ``width``,
    including null ones. Rows with the same id are ordered by text, and the second of two identical
    rows is treated as a duplicate of the first.

    With ``as_text`` a character is removed only if all its bytes are, and ``kept`` is a string.
    ``max_group`` limits how many segments must be co-located in one task. It never changes the
    result.
    """
    if width < 1 or max_group < 1:
        raise ValueError("width and max_group must be positive")
    blocks = BlockedCorpus.of(docs, block_bytes)
    spans = _find_repeated_spans(blocks, width, max_group)
    deduplicated = blocks.map_with(
        spans, partial(_remove_spans, as_text=as_text), DEDUPLICATED_SCHEMA
    )
    return (
        deduplicated.withColumn("kept", F.col("kept").cast("string"))
        if as_text
        else deduplicated
    )
