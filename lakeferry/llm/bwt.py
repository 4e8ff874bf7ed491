"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge their suffix orders.

The merge uses the interleave refinement of Holt and McMillan ("Merging of multi-string BWTs with
applications", 2014). As in Egidi and Manzini ("Lightweight BWT and LCP merging via the Gap
algorithm", 2017), it computes longest common prefix (LCP) lengths during the passes and skips rows
that are already resolved.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from lakeferry.llm.arrays import (
    dense_ranks,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    slice_by_budget,
)

TERMINATOR = 0
SYMBOL_BITS = 9
SHARD_SYMBOLS = 16_000
STRIDE = 5
# Filtering out resolved rows is only worth the cost once they exceed this fraction of the rows.
RESOLVED_FRACTION = 0.15


class Shard(NamedTuple):
    """A suffix array and its BWT: the start offset and preceding symbol of each sorted suffix."""

    suffixes: np.ndarray
    transform: np.ndarray


def to_terminated_symbols(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode each byte as its value plus one and append ``TERMINATOR`` to every string."""
    min_dtype = np.min_scalar_type(int(data.max(initial=0)) + 1)
    return np.insert(data.astype(min_dtype) + 1, offsets[1:], TERMINATOR)


def build_shard(symbols: np.ndarray) -> Shard:
    """Build the suffix array and BWT of terminated strings.

    Suffixes are sorted by progressively longer prefixes. Earlier terminators sort first.
    """
    size = len(symbols)
    index = np.arange(size, dtype=np.uint64)
    index_bits = size.bit_length()
    terminators = np.flatnonzero(symbols == TERMINATOR)
    ranks = symbols.astype(np.uint64) + len(terminators)
    ranks[terminators] = index[: len(terminators)]
    depth = 1
    while True:
        rank_bits = int(ranks.max(initial=1)).bit_length()
        ranks_per_key = (64 - index_bits) // rank_bits
        if ranks_per_key < 2:
            raise ValueError(f"a shard of {size} symbols is too large")
        keys = np.zeros(size, np.uint64)
        for shifted_ranks in (ranks[step * depth :] for step in range(ranks_per_key)):
            keys <<= rank_bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        keys = np.sort(keys << index_bits | index)
        suffixes = (keys & (1 << index_bits) - 1).view(np.int64)
        is_new_prefix = run_start_mask(keys >> index_bits)
        if is_new_prefix.all():
            return Shard(suffixes, symbols[suffixes - 1])
        ranks[suffixes] = np.cumsum(is_new_prefix) - 1
        depth *= ranks_per_key


def _last_to_first(bwt: np.ndarray) -> np.ndarray:
    """Return the LF mapping from each BWT row to the row of the suffix one symbol longer."""
    lf_mapping = np.empty(len(bwt), np.intp)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(len(bwt))
    return lf_mapping


def _split_blocks(
    blocks: np.ndarray, is_block_start: np.ndarray, tail_blocks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split blocks where ``tail_blocks`` changes; return the moved indices and their new blocks.

    A block is identified by its start position in the merged order, and ``is_block_start`` marks
    its first entry.
    """
    bounds = np.flatnonzero(
        np.append(is_block_start | run_start_mask(tail_blocks), True)
    )
    splits = np.flatnonzero(~is_block_start.take(bounds[:-1]))
    first_of_block = np.maximum.accumulate(
        (splits - 1) * run_start_mask(splits - np.arange(len(splits)))
    )
    starts = bounds[splits]
    sizes = bounds[splits + 1] - bounds[splits]
    return concat_ranges(starts, sizes), np.repeat(
        blocks[starts] + starts - bounds[first_of_block], sizes
    )


def _widen_transform(
    bwt: np.ndarray, lf_mapping: np.ndarray, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a BWT whose symbols are ranks of ``stride`` preceding symbols, and its LF mapping."""
    rows = np.arange(len(bwt))
    codes = np.zeros(len(bwt), np.int64)
    is_within_string = np.ones(len(bwt), bool)
    for distance in range(stride):
        symbols = bwt.take(rows)
        rows = lf_mapping.take(rows)
        codes |= symbols.astype(np.int64) << SYMBOL_BITS * distance
        is_within_string &= symbols != TERMINATOR
    ranks = dense_ranks(np.where(is_within_string, codes, TERMINATOR))
    return ranks.astype(np.min_scalar_type(ranks.max())), rows


def _refine_interleave(
    rows: np.ndarray,
    lcp: np.ndarray,
    bwt: np.ndarray,
    lf_mapping: np.ndarray,
    depths: range,
) -> np.ndarray:
    """Refine the interleave ``rows`` once per prefix length in ``depths``, updating ``lcp``.

    Tied rows form a block, and splitting a block determines the LCP at the new boundary. A row in a
    singleton block is in its final position and can be skipped in later passes.
    """
    index = np.arange(len(rows), dtype=np.int32)
    blocks = np.maximum.accumulate(index * (lcp < depths.start))
    block_start = index.copy()
    block_start[rows] = blocks
    for depth in depths:
        symbols = bwt.take(rows)
        order = symbols.argsort(kind="stable")[
            len(symbols) - np.count_nonzero(symbols) :
        ]
        rows = lf_mapping.take(rows).take(order)
        tail_blocks = blocks.take(order)
        blocks = block_start.take(rows)
        is_block_start = run_start_mask(blocks)
        moved, new_starts = _split_blocks(blocks, is_block_start, tail_blocks)
        block_start[rows[moved]] = blocks[moved] = new_starts
        lcp[new_starts] = depth
        is_resolved = is_block_start & np.append(is_block_start[1:], True)
        if np.count_nonzero(is_resolved) > RESOLVED_FRACTION * len(rows):
            rows = rows[~is_resolved]
            blocks = blocks[~is_resolved]
    ordinals = index[: len(rows)]
    interleave = np.empty_like(lf_mapping)
    block_start[rows] += ordinals - np.maximum.accumulate(
        ordinals * run_start_mask(blocks)
    )
    interleave[block_start] = index
    return interleave


def merge_transforms(
    transforms: Sequence[np.ndarray], depth: int, stride: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the rows of ``transforms``, sorting suffixes by their first ``depth`` symbols.

    Returns the rows in merged order, as indices into the concatenated transforms, and the LCP of
    each with the previous row, capped at ``depth``. No text is compared: each pass stably sorts the
    rows by their preceding symbol, which extends an ordering by h symbols to h + 1. After the first
    few passes, each one processes ``stride`` symbols (at most 7). The order is the same, but an LCP
    below ``depth`` may be underestimated by up to ``stride`` - 1.
    """
    bwt = np.concatenate(transforms)
    bases = lengths_to_offsets([len(transform) for transform in transforms])
    lf_mapping = np.concatenate(
        [base + _last_to_first(t) for base, t in zip(bases, transforms)]
    )
    order = np.argsort(bwt, kind="stable")
    lcp = np.where(run_start_mask(bwt[order]) | (bwt[order] == TERMINATOR), 0, depth)
    initial_depth = min(stride + depth % stride, depth)
    rows = _refine_interleave(
        lf_mapping[order], lcp, bwt, lf_mapping, range(1, initial_depth)
    )
    widened = _widen_transform(bwt, lf_mapping, stride)
    return (
        _refine_interleave(rows, lcp, *widened, range(initial_depth, depth, stride)),
        lcp,
    )


def find_repeated_windows(
    data: np.ndarray,
    offsets: np.ndarray,
    width: int,
    shard_symbols: int = SHARD_SYMBOLS,
) -> np.ndarray:
    """Return the sorted start positions of ``width``-byte windows that duplicate an earlier one.

    ``offsets`` splits ``data`` into strings, and windows never cross string boundaries. Equal
    windows form an interval in the merged order, in which all but the earliest are duplicates.
    """
    if not len(data):
        return np.empty(0, np.int64)
    symbols = to_terminated_symbols(data, offsets)
    bounds = offsets + np.arange(len(offsets))
    ranges = [
        (bounds[p.start], bounds[p.stop])
        for p in slice_by_budget(np.diff(bounds), shard_symbols)
    ]
    shards = [build_shard(symbols[start:stop]) for start, stop in ranges]
    interleave, lcp = merge_transforms(
        [shard.transform for shard in shards], width, STRIDE
    )
    suffixes = np.concatenate(
        [start + shard.suffixes for (start, _), shard in zip(ranges, shards)]
    )
    suffixes = suffixes[interleave]
    interval_starts = np.flatnonzero(lcp < width)
    earliest = np.minimum.reduceat(suffixes, interval_starts)
    is_repeat = suffixes != np.repeat(
        earliest, np.diff(interval_starts, append=len(suffixes))
    )
    repeats = np.sort(suffixes[is_repeat])
    return repeats - (np.searchsorted(bounds, repeats, "right") - 1)
