"""What the corpus operators share inside tasks: vectorised steps on words, hashes and runs."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def release_memory() -> None:
    """Hand freed memory back. A worker outlives its tasks, and would keep the peak of each pool."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit ``values`` over all others (the SplitMix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def extend(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The hashes of sequences after one more element is appended to each."""
    return mix64(hashes * MULTIPLIER + following)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of several ranges, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """True for the first row and wherever a row differs from the one before it."""
    heads = np.zeros(len(columns[0]), bool)
    heads[:1] = True
    for column in columns:
        heads[1:] |= column[1:] != column[:-1]
    return heads


def dense_ranks(values: np.ndarray) -> np.ndarray:
    """For each of the non-negative ``values``, how many distinct ones are smaller.

    Sorting numbers is several times faster than sorting indices by them. So each index rides below
    the high bits of its value, and a second sort only has to mend the few that those left tied.
    """
    values, index_bits = values.astype(np.uint64), len(values).bit_length()
    dropped = max(int(values.max(initial=0)).bit_length() + index_bits - 64, 0)
    order = values >> dropped << index_bits | np.arange(len(values), dtype=np.uint64)
    order.sort()
    order = (order & (1 << index_bits) - 1).view(np.int64)
    values = values[order]
    if (values[1:] < values[:-1]).any():
        mended = np.argsort(values, kind="stable")
        order, values = order[mended], values[mended]
    ranks = np.empty(len(values), np.int64)
    ranks[order] = np.cumsum(run_start_mask(values)) - 1
    return ranks


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut items into consecutive slices that exceed ``budget`` by less than their last item."""
    starts = np.flatnonzero(run_start_mask(lengths_to_offsets(sizes)[:-1] // budget))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def slice_texts(texts: pa.Array, budget: int = SLICE_BYTES) -> Iterator[slice]:
    """Slices of whole texts that bound a task's working memory, whatever the size of a batch."""
    return slice_by_budget(pc.binary_length(texts).to_numpy() + 1, budget)


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of ``strings`` end to end, and the offsets that divide them."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """The inverse of ``bytes_of``, as an array of large strings or large binaries."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """``values`` divided into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


class EncodedWords(NamedTuple):
    """The words of several texts, end to end, as indices into their own vocabulary."""

    vocabulary: list[str]
    indices: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> EncodedWords:
        """Split at ASCII white space. ``owners`` numbers each word's text, ``counts`` its words."""
        lists = pc.ascii_split_whitespace(texts)
        words = lists.flatten()
        is_word = pc.binary_length(words).to_numpy() > 0
        owners = np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy())[
            is_word
        ]
        encoded = words.dictionary_encode()
        indices = encoded.indices.to_numpy()[is_word]
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return cls(
            vocabulary, indices, owners, np.bincount(owners, minlength=len(texts))
        )

    def hashes(self) -> np.ndarray:
        """A 64-bit hash for every word."""
        distinct = map(xxhash.xxh3_64_intdigest, map(str.encode, self.vocabulary))
        return np.fromiter(distinct, np.uint64, len(self.vocabulary))[self.indices]

    def positions(self) -> np.ndarray:
        """How many words precede each word in its text."""
        return concat_ranges(np.zeros_like(self.counts), self.counts)

    def ngram_hashes(self, longest: int) -> Iterator[np.ndarray]:
        """For n from 1 to ``longest``, the hash of the last n words up to each word.

        Near the start of a text, it is the hash of as many words as there are.
        """
        hashes = words = self.hashes()
        openers = np.flatnonzero(run_start_mask(self.owners))
        yield hashes
        for _ in range(1, longest):
            hashes = extend(np.roll(hashes, 1), words)
            hashes[openers] = words[openers]
            yield hashes
