import os
import random

import numpy as np
import pytest

from lakeferry.llm import bwt
from lakeferry.llm.arrays import dense_ranks, lengths_to_offsets


def generate_byte_strings(rng, n_strings):
    lengths = [rng.randrange(40) for _ in range(n_strings)]
    return [bytes(rng.choices(b"\x00aaaa\xff", k=length)) for length in lengths]


def to_buffer_and_offsets(strings):
    return np.frombuffer(b"".join(strings), np.uint8), lengths_to_offsets(
        [len(s) for s in strings]
    )


@pytest.mark.parametrize("stride", [1, 2, 5])
@pytest.mark.parametrize("depth", [1, 2, 5, 7, 40])
def test_merge_matches_naive_suffix_order_and_lcp(depth, stride):
    rng = random.Random(depth)
    transforms, suffixes = [], []
    for strings in (
        generate_byte_strings(rng, n_strings) for n_strings in (1, 7, 12, 3)
    ):
        shard = bwt.build_shard(
            bwt.to_terminated_symbols(*to_buffer_and_offsets(strings))
        )
        shard_suffixes = [
            string[start:] for string in strings for start in range(len(string) + 1)
        ]
        assert [shard_suffixes[start] for start in shard.suffixes] == sorted(
            shard_suffixes
        )
        transforms.append(shard.transform)
        suffixes += [suffix[:depth] for suffix in sorted(shard_suffixes)]
    interleave, lcp = bwt.merge_transforms(transforms, depth)
    assert interleave.tolist() == sorted(range(len(suffixes)), key=suffixes.__getitem__)
    sorted_suffixes = sorted(suffixes)
    exact_lcp = np.array(
        [
            len(os.path.commonprefix(pair))
            for pair in zip([b"", *sorted_suffixes], sorted_suffixes)
        ]
    )
    assert set(exact_lcp - lcp) <= set(range(stride))
    assert (lcp == depth).tolist() == (exact_lcp == depth).tolist()


@pytest.mark.parametrize("shard_symbols", [1, 50, 10_000])
@pytest.mark.parametrize("width", [1, 4, 7, 17])
def test_finds_repeated_windows_after_first_occurrence(width, shard_symbols):
    strings = generate_byte_strings(random.Random(width), 60)
    data, offsets = to_buffer_and_offsets(strings)
    first_seen, expected = {}, []
    for offset, string in zip(offsets, strings):
        for start in range(len(string) - width + 1):
            if (
                first_seen.setdefault(string[start : start + width], offset + start)
                < offset + start
            ):
                expected.append(offset + start)
    assert (
        bwt.find_repeated_windows(data, offsets, width, shard_symbols).tolist()
        == expected
    )


def test_dense_ranks_distinguish_values_differing_only_in_low_bits():
    values = np.array([2**64 - 1, 5, 2**64 - 2, 4, 2**64 - 1, 0], np.uint64)
    assert dense_ranks(values).tolist() == [4, 2, 3, 1, 4, 0]
    assert dense_ranks(values[:0]).tolist() == []
