"""Exact Jaccard self-join on word shingles with adaptive prefix filtering (Wang, Li and Feng, 2012).

Shingles are sorted by ascending corpus frequency. Two similar sets must share at least one prefix
shingle, and at least l if the prefixes are extended by l - 1. Each document chooses its own l from
a cost model, and only pairs with that many matches are verified.

Large duplicate clusters must not produce a quadratic number of pairs. Identical sets are
deduplicated to one representative. Each remaining document is first compared only with its most
central candidate, which groups near-duplicates around a hub. The full join then runs across groups
only, since a link between already connected documents cannot change the components. With
``all_links``, the hub step is skipped and the join returns every link between distinct sets.
"""

from __future__ import annotations

import math
from collections import deque
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.llm.arrays import (
    EncodedWords,
    lengths_to_offsets,
    release_memory,
    run_start_mask,
)
from lakeferry.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus, Columns, CountTable
from lakeferry.llm.documents import drop_null_ids, settle
from lakeferry.operators.graph import find_connected_components
from lakeferry.operators.skew import join_in_blocks, skew_safe_join
from lakeferry.scratch import collect_aggregates

# Cost of verifying one shingle of a candidate, relative to one row of the prefix join.
VERIFY_COST = 0.05
# The hub search continues while a prefix shingle collides with more sets than this on average, and
# the last iteration reduced the collision count to at most this fraction of its previous value.
DENSE_COLLISION_THRESHOLD = 16
WORTHWHILE_FRACTION = 0.9
PARITY_BITS = 1024

# ``shared`` lists the shingles that also occur in other documents, rarest first. Each bit of
# ``parities`` is set if an odd number of them hash to it (the bitmap filter of Sandes et al., 2020).
# The columns after ``size`` are null if too few shingles are shared to reach the threshold.
_PROFILES_SCHEMA = """
    doc_id long, size long,
    digest binary, matches int, standing long, shared array<long>, parities array<long>
"""


class NearDuplicates(NamedTuple):
    """Near-duplicate components and the links that connect them.

    ``members`` has ``doc_id``, ``n_shingles`` and ``component_id`` for every row.
    ``links`` has ``doc_id``, ``partner`` and ``similarity`` for enough verified pairs to connect
    each component, or for all of them if ``all_links`` is set.
    """

    members: DataFrame
    links: DataFrame


@dataclass(frozen=True)
class PrefixScheme:
    """Prefix filter bounds for a similarity ``threshold``, in exact integer arithmetic."""

    threshold: Fraction
    max_matches: int

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap a set of ``size`` shingles needs to reach the threshold."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def choose_matches(self, frequencies: np.ndarray) -> int:
        """Choose the number of required prefix matches that minimizes the estimated cost.

        ``frequencies`` holds the set's shingle frequencies in ascending order. A longer prefix
        joins more postings but requires more matches, so fewer candidates reach verification.
        """
        size = len(frequencies)
        min_overlap = self.least_overlap(size)
        matches = np.arange(1, min(self.max_matches, min_overlap) + 1)
        postings = np.cumsum(frequencies - 1)[size - min_overlap + matches - 1]
        return int(
            matches[np.argmin(postings + postings / matches * VERIFY_COST * size)]
        )

    def suffices(self, overlap: Column, size: str, other_size: str) -> Column:
        """Check whether sets of these sizes reach the threshold with the given ``overlap``."""
        numerator, denominator = self.threshold.as_integer_ratio()
        total_size = F.col(size) + F.col(other_size)
        return (
            overlap.cast("long") * (numerator + denominator) >= total_size * numerator
        )


def _build_shingle_sets(block: Block, width: int) -> list[np.ndarray]:
    words = EncodedWords.split(pc.ascii_lower(block.texts))
    release_memory()
    (hashes,) = deque(words.ngram_hashes(width), maxlen=1)
    sets = []
    for start, stop in pairwise(lengths_to_offsets(words.counts).tolist()):
        sorted_hashes = np.sort(hashes[max(min(start + width, stop) - 1, start) : stop])
        sets.append(sorted_hashes[run_start_mask(sorted_hashes)])
    return sets


def _build_profile(
    shingles: np.ndarray, frequencies: np.ndarray, scheme: PrefixScheme
) -> tuple:
    """Compute the ``_PROFILES_SCHEMA`` fields after ``doc_id`` from sorted shingle hashes."""
    size = len(shingles)
    n_shared = np.count_nonzero(frequencies > 1)
    if n_shared < max(scheme.least_overlap(size), 1):
        return size, None, None, None, None, None
    order = np.argsort(frequencies, kind="stable")
    sorted_freqs = frequencies[order]
    digest = xxhash.xxh3_128_digest(shingles)
    # The median frequency estimates the size of the set's group. The most central set contains
    # exactly the shingles found in most of the group. Far more frequent ones carry no signal.
    relative_freqs = sorted_freqs / sorted_freqs[size // 2]
    centrality = (2 * np.minimum(relative_freqs[relative_freqs < 2], 1) - 1).sum()
    hub_score = round(centrality) << 32 | int.from_bytes(digest[:4], "big")
    shared = shingles[order[-n_shared:]].view(np.int64)
    parities = np.packbits(np.bincount(shared % PARITY_BITS, minlength=PARITY_BITS) % 2)
    return (
        size,
        digest,
        scheme.choose_matches(sorted_freqs),
        hub_score,
        shared,
        parities.view(np.int64),
    )


def _build_profiles(
    docs: DataFrame, width: int, scheme: PrefixScheme, block_bytes: int
) -> DataFrame:
    blocks = BlockedCorpus.of(docs, block_bytes)
    table = CountTable(blocks.count)

    def profile_block(block: Block, joined_counts: pa.Table) -> Columns:
        sets = _build_shingle_sets(block, width)
        _, frequencies = table.read(np.concatenate(sets), joined_counts)
        set_freqs = np.split(
            frequencies, np.cumsum([len(shingles) for shingles in sets])[:-1]
        )
        for i in np.flatnonzero(~run_start_mask(block.doc_ids)):
            if block.texts[i] == block.texts[i - 1]:
                # Exclude duplicate rows from the join; they get their component through doc_id.
                set_freqs[i][:] = 1
        return block.doc_ids, *zip(
            *(_build_profile(*pair, scheme) for pair in zip(sets, set_freqs))
        )

    counts = table.partial_counts(
        blocks, lambda block: np.concatenate(_build_shingle_sets(block, width))
    )
    return blocks.map_with(table.join(counts), profile_block, _PROFILES_SCHEMA)


def _add_prefixes(sets: DataFrame, scheme: PrefixScheme) -> DataFrame:
    """Replace ``shared`` with its length and the longest ``prefix`` any comparison can require."""
    numerator, denominator = scheme.threshold.as_integer_ratio()
    length = (
        F.size("shared")
        - F.ceil(F.col("size") * numerator / denominator)
        + scheme.max_matches
    )
    prefix = F.slice("shared", 1, length.cast("int"))
    return sets.withColumns({"n_shared": F.size("shared"), "prefix": prefix}).drop(
        "shared"
    )


def _build_postings(prefixes: DataFrame) -> DataFrame:
    """Explode prefixes into one row per ``shingle``.

    ``rest`` is the number of shingles remaining in the set, including the current one.
    """
    exploded = prefixes.select("*", F.posexplode("prefix").alias("place", "shingle"))
    return exploded.withColumn("rest", F.col("n_shared") - F.col("place")).drop(
        "prefix", "place"
    )


def _filter_by_min_matches(meetings: DataFrame, partner_col: str) -> DataFrame:
    match_counts = meetings.groupBy("doc_id", "matches", partner_col).count()
    return match_counts.filter(F.col("count") >= F.col("matches")).select(
        "doc_id", partner_col
    )


def _verified(
    candidates: DataFrame, sets: DataFrame, scheme: PrefixScheme
) -> DataFrame:
    """Return ``doc_id``, ``partner`` and ``similarity`` for pairs that reach the threshold."""
    left = sets.select("doc_id", "size", "shared")
    right = left.toDF("partner", "other_size", "other_shared")
    pairs = settle(candidates).join(left, "doc_id").join(right, "partner")
    overlap = F.size(F.array_intersect("shared", "other_shared"))
    similarity = (overlap / (F.col("size") + F.col("other_size") - overlap)).alias(
        "similarity"
    )
    similar_pairs = pairs.filter(scheme.suffices(overlap, "size", "other_size"))
    return settle(similar_pairs.select("doc_id", "partner", similarity))


def _link_to_hubs(
    prefixes: DataFrame, sets: DataFrame, scheme: PrefixScheme
) -> DataFrame:
    """Link each set to the candidate with the highest ``standing``, then retry unlinked sets."""
    links = None
    prev_collisions = math.inf
    n_sets = F.col("n_sets")
    while True:
        postings = _build_postings(prefixes)
        shingle_stats = postings.groupBy("shingle").agg(
            F.count("*").cast("double").alias("n_sets"), F.max("standing").alias("top")
        )
        shingle_stats = settle(shingle_stats.filter(n_sets > 1))
        totals = collect_aggregates(
            shingle_stats, postings=F.sum(n_sets), meetings=F.sum(n_sets * n_sets)
        )
        collisions = totals.meetings or 0
        budget = DENSE_COLLISION_THRESHOLD * (totals.postings or 0)
        if (
            links is not None
            and not budget < collisions <= WORTHWHILE_FRACTION * prev_collisions
        ):
            return links
        hub_matches = postings.join(shingle_stats, "shingle").filter(
            F.col("top") > F.col("standing")
        )
        top_scores = (
            _filter_by_min_matches(hub_matches, "top")
            .groupBy("doc_id")
            .agg(F.max("top").alias("top"))
        )
        hubs = prefixes.select(
            F.col("standing").alias("top"), F.col("doc_id").alias("partner")
        )
        new_links = _verified(top_scores.join(hubs, "top"), sets, scheme)
        linked_ids = new_links.select(
            F.explode(F.array("doc_id", "partner")).alias("doc_id")
        )
        prefixes = prefixes.join(linked_ids.distinct(), "doc_id", "left_anti")
        links = new_links if links is None else links.union(new_links)
        prev_collisions = collisions


def _find_cross_group_sets(prefixes: DataFrame) -> DataFrame:
    """Return the sets that share a prefix shingle with a set in another group."""
    postings = _build_postings(prefixes).select("shingle", "group", "doc_id")
    spans_groups = (F.min("group") < F.max("group")).alias("is_mixed")
    cross_group_shingles = (
        postings.groupBy("shingle").agg(spans_groups).filter("is_mixed")
    )
    doc_ids = (
        skew_safe_join(postings, cross_group_shingles, ["shingle"], "left_semi")
        .select("doc_id")
        .distinct()
    )
    return prefixes.join(doc_ids, "doc_id", "left_semi")


def _overlap_upper_bound(matches: Column | int, col_prefix: str = "") -> Column:
    """Return the maximum overlap if a posting is among a pair's first ``matches`` matches."""
    return F.least(
        F.col(f"{col_prefix}rest") + matches - 1, F.col(f"{col_prefix}n_shared")
    )


def _may_link(scheme: PrefixScheme, all_odd_col: str, any_odd_col: str) -> Column:
    """Check whether a posting could reach the threshold with an indexed set or any set in a group.

    Each bit that differs between two parity bitmaps implies a shingle found in only one of the sets.
    """
    bitmap = F.col("parities")
    all_odd = F.col(all_odd_col)
    any_odd = F.col(any_odd_col)
    min_hamming = sum(
        F.bit_count(
            bitmap[i].bitwiseOR(all_odd[i]).bitwiseXOR(bitmap[i].bitwiseAND(any_odd[i]))
        )
        for i in range(PARITY_BITS // 64)
    )
    bitmap_bound = F.floor(
        (F.col("n_shared") + F.col("other_n_shared") - min_hamming) / 2
    )
    max_overlap = F.least(
        _overlap_upper_bound(F.col("matches")),
        _overlap_upper_bound(F.col("matches"), "other_"),
        bitmap_bound,
    )
    return (F.col("size") >= F.col("other_size")) & scheme.suffices(
        max_overlap, "size", "other_size"
    )


def _build_inverted_index(
    postings: DataFrame, index_key: Column, scheme: PrefixScheme
) -> DataFrame:
    """Index postings by ``index_key``, keeping those that can match as a pair's smaller set."""
    value_cols = ("size", "n_shared", "rest", "parities")
    return postings.filter(
        scheme.suffices(_overlap_upper_bound(scheme.max_matches), "size", "size")
    ).select(
        index_key.alias("entry"),
        F.col("doc_id").alias("partner"),
        *(F.col(name).alias(f"other_{name}") for name in value_cols),
    )


def _probe_index(
    index: DataFrame, probes: DataFrame, scheme: PrefixScheme
) -> DataFrame:
    """Return the pairs that match on at least as many index keys as the larger set requires."""
    collisions = (
        join_in_blocks(
            index, probes, key="entry", left_id="partner", left_size="members"
        )
        .filter(
            (F.col("size") > F.col("other_size")) | (F.col("doc_id") > F.col("partner"))
        )
        .filter(_may_link(scheme, "other_parities", "other_parities"))
    )
    return _filter_by_min_matches(collisions, "partner")


def _candidates(prefixes: DataFrame, scheme: PrefixScheme) -> DataFrame:
    """Return all pairs with at least as many prefix matches as the larger set requires."""
    postings = _build_postings(prefixes).withColumnRenamed("shingle", "entry")
    index = _build_inverted_index(postings, F.col("entry"), scheme)
    key_counts = index.groupBy("entry").agg(F.count("*").alias("members"))
    index_with_counts, probes = (
        skew_safe_join(df, key_counts, ["entry"], "inner") for df in (index, postings)
    )
    return _probe_index(index_with_counts, probes, scheme)


def _find_cross_group_candidates(
    prefixes: DataFrame, scheme: PrefixScheme
) -> DataFrame:
    """Return cross-group pairs with at least as many prefix matches as the larger set requires.

    Each group is first indexed as a whole, using the most permissive bounds of its members. Only
    sets with enough matches against a group are joined to its members, one block per task.
    """
    postings = _build_postings(prefixes)
    index = _build_inverted_index(postings, F.struct("shingle", "group"), scheme)
    bitmap_words = [F.col("other_parities")[i] for i in range(PARITY_BITS // 64)]
    group_stats = index.groupBy("entry").agg(
        F.count("*").alias("members"),
        F.min("other_size").alias("other_size"),
        *(F.max(name).alias(name) for name in ("other_n_shared", "other_rest")),
        F.array(*map(F.bit_and, bitmap_words)).alias("surely_odd"),
        F.array(*map(F.bit_or, bitmap_words)).alias("maybe_odd"),
    )
    probes = (
        postings.join(group_stats, F.col("shingle") == F.col("entry.shingle"))
        .filter(F.col("group") != F.col("entry.group"))
        .filter(_may_link(scheme, "surely_odd", "maybe_odd"))
        .select(*postings.columns, "entry", "members")
        .withColumn(
            "found", F.count("*").over(Window.partitionBy("doc_id", "entry.group"))
        )
        .filter(F.col("found") >= F.col("matches"))
    )
    index_with_counts = skew_safe_join(
        index, group_stats.select("entry", "members"), ["entry"], "inner"
    )
    return _probe_index(index_with_counts, probes, scheme)


def _map_ids_to_leaders(rows: DataFrame, id_mapping: DataFrame, name: str) -> DataFrame:
    """Replace each id in column ``name`` with its ``leader``, leaving unmapped ids unchanged."""
    joined = rows.join(id_mapping.toDF(name, "leader"), name, "left")
    return joined.withColumn(name, F.coalesce("leader", name)).drop("leader")


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    max_matches: int = 8,
    block_bytes: int = BLOCK_BYTES,
    all_links: bool = False,
) -> NearDuplicates:
    """Cluster documents whose sets of ``width``-word shingles reach the Jaccard ``threshold``.

    Text is ASCII-lowercased and split on ASCII whitespace, and shingles are compared by 64-bit
    hash. A text shorter than ``width`` words yields one shingle; a null or blank text yields none
    and matches nothing. Each component is identified by its smallest ``doc_id``. Rows with the same
    id all appear in ``members``, in the same component. ``max_matches`` only affects performance.

    With ``all_links``, identical sets are linked to the smallest id among them, and ``links``
    contains every pair of those representatives that reaches the threshold. The components are
    unchanged, but the link count can be quadratic in the number of distinct near-duplicates.
    """
    if width < 1 or max_matches < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width and max_matches must be positive, and threshold in (0, 1]"
        )
    scheme = PrefixScheme(Fraction(threshold).limit_denominator(10**6), max_matches)
    profiles = settle(_build_profiles(docs, width, scheme, block_bytes))
    sets = profiles.filter(F.col("digest").isNotNull())

    representatives = sets.groupBy("digest").agg(F.min("doc_id").alias("partner"))
    is_representative = F.col("doc_id") == F.col("partner")
    mapped_sets = skew_safe_join(
        _add_prefixes(sets, scheme), representatives, ["digest"], "inner"
    ).drop("digest")
    mapped_sets = settle(
        mapped_sets.withColumn("prefix", F.when(is_representative, F.col("prefix")))
    )
    prefixes = mapped_sets.filter(is_representative).drop("partner")
    exact_links = mapped_sets.filter(~is_representative).select(
        "doc_id", "partner", F.lit(1.0).alias("similarity")
    )

    intra_group_links = (
        exact_links
        if all_links
        else exact_links.union(_link_to_hubs(prefixes, sets, scheme))
    )
    groups = find_connected_components(
        intra_group_links.toDF("src", "dst", "similarity")
    )
    if all_links:
        candidates = _candidates(prefixes, scheme)
    else:
        grouped = _map_ids_to_leaders(
            prefixes.withColumn("group", F.col("doc_id")), groups, "group"
        )
        candidates = _find_cross_group_candidates(
            settle(_find_cross_group_sets(grouped)), scheme
        )
    cross_group_links = _verified(candidates, sets, scheme)
    group_edges = _map_ids_to_leaders(
        cross_group_links.toDF("src", "dst", "similarity"), groups, "src"
    )
    components = find_connected_components(
        _map_ids_to_leaders(group_edges, groups, "dst")
    )

    members = profiles.withColumns(
        {"n_shingles": F.col("size"), "component_id": F.col("doc_id")}
    )
    members = _map_ids_to_leaders(
        _map_ids_to_leaders(members, groups, "component_id"), components, "component_id"
    )
    return NearDuplicates(
        members.select("doc_id", "n_shingles", "component_id"),
        intra_group_links.union(cross_group_links),
    )


def keep_one_per_component(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` to the row with the smallest id per component, breaking ties by text."""
    duplicate_ids = members.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    rows = drop_null_ids(docs).select("doc_id", F.struct("*").alias("row"))
    row_num = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("row.text"))
    )
    unique_rows = rows.withColumn("place", row_num).filter(F.col("place") == 1)
    return unique_rows.join(settle(duplicate_ids), "doc_id", "left_anti").select(
        "row.*"
    )
