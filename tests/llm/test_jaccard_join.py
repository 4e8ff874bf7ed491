import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from lakeferry.llm import jaccard_join as joins
from lakeferry.llm.jaccard_join import (
    PrefixScheme,
    jaccard_join,
    keep_one_per_component,
)
from lakeferry.operators import skew
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    apply_random_edits,
    make_docs_df,
    make_empty_docs_df,
    generate_prose,
    split_words,
)


def shingles(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + bool(words))
    }


def brute_force_components(texts, width=5, threshold=Fraction(3, 4)):
    shingle_sets, component_ids = [shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and overlap >= threshold * (len(left) + len(right) - overlap):
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return {
        i: (i, len(shingle_sets[i]), component_id)
        for i, component_id in enumerate(component_ids)
    }


def members(result):
    return {doc_id: tuple(row) for doc_id, row in collect_by_id(result.members).items()}


def test_components_match_brute_force(spark):
    base_words = generate_prose(1, 104).split(" ")
    long_words = generate_prose(2, 400).split(" ")
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("ONE", "Two  Words", "two\nwords", "Éa", "éa", "1 2 3 4 5", "1 2 3 4"),
        *(" ".join(base_words[:n_words]) for n_words in (104, 79, 60)),
        *(" ".join(long_words[start : start + 100]) for start in range(0, 300, 10)),
        *(
            apply_random_edits(generate_prose(n % 4 + 10, 120), n, n % 9)
            for n in range(120)
        ),
    ]
    random.Random(0).shuffle(texts)
    result = jaccard_join(make_docs_df(spark, texts))
    assert members(result) == brute_force_components(texts)
    for link in result.links.collect():
        left = shingles(texts[link.doc_id], 5)
        right = shingles(texts[link.partner], 5)
        assert link.similarity == len(left & right) / len(left | right) >= 0.75


@pytest.mark.parametrize(
    "threshold, max_matches", [(Fraction(3, 5), 8), (Fraction(2, 3), 1)]
)
def test_small_sets_near_threshold_match_brute_force(spark, threshold, max_matches):
    rng = random.Random(max_matches)
    texts = [
        " ".join(map(str, rng.sample(range(30), rng.randint(1, 17))))
        for _ in range(300)
    ]
    result = jaccard_join(make_docs_df(spark, texts), 1, float(threshold), max_matches)
    assert members(result) == brute_force_components(texts, 1, threshold)


def test_all_links_match_brute_force_over_distinct_sets(spark, monkeypatch):
    monkeypatch.setattr(skew, "BLOCK_ROWS", 4)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(apply_random_edits(generate_prose(n % 3, 120), n, n % 7) for n in range(100)),
    ]
    shingle_sets = [frozenset(shingles(text, 5)) for text in texts]
    first_ids = {
        ngrams: shingle_sets.index(ngrams) for ngrams in shingle_sets if ngrams
    }
    duplicate_pairs = [
        (first_ids[ngrams], i, 1.0)
        for i, ngrams in enumerate(shingle_sets)
        if ngrams and first_ids[ngrams] != i
    ]
    scored_pairs = (
        (first_ids[left], first_ids[right], len(left & right) / len(left | right))
        for left, right in combinations(first_ids, 2)
    )
    similar_pairs = [pair for pair in scored_pairs if pair[2] >= 0.75]
    assert duplicate_pairs and len(similar_pairs) > len(texts)
    result = jaccard_join(make_docs_df(spark, texts), all_links=True)
    links = [(*sorted(link[:2]), link.similarity) for link in result.links.collect()]
    assert sorted(links) == sorted(duplicate_pairs + similar_pairs)
    assert members(result) == brute_force_components(texts)


def test_large_duplicate_clusters_need_about_one_verification_per_document(
    spark, monkeypatch
):
    candidate_counts = []
    original_verify = joins._verified

    def verify_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(joins, "_verified", verify_spy)
    base_text = generate_prose(1, 150)
    texts = [generate_prose(2, 150)] * 500 + [
        apply_random_edits(base_text, seed, seed % 4) for seed in range(1000)
    ]
    members_by_id = members(jaccard_join(make_docs_df(spark, texts)))
    assert [members_by_id[i][2] for i in range(1500)] == [0] * 500 + [500] * 1000
    assert sum(candidate_counts) <= 1000


def test_prefix_is_extended_only_while_cheaper_than_verification():
    scheme = PrefixScheme(Fraction(3, 4), max_matches=8)
    assert scheme.choose_matches(np.array([1] * 90 + [2] * 11 + [9999] * 299)) == 1
    assert scheme.choose_matches(np.array([1] * 90 + [2] * 13 + [9999] * 297)) == 3
    assert scheme.choose_matches(np.array([50] * 400)) == 8
    assert scheme.choose_matches(np.array([50])) == 1


def test_keeps_one_row_per_component(spark):
    docs_df = make_docs_df(
        spark,
        [
            generate_prose(1, 90),
            apply_random_edits(generate_prose(1, 90), 1, 1),
            None,
            None,
            generate_prose(2, 90),
        ],
    )
    duplicated_df = docs_df.union(docs_df)
    members_df = jaccard_join(duplicated_df).members
    assert members_df.count() == 10
    deduplicated_df = keep_one_per_component(duplicated_df, members_df)
    assert (deduplicated_df.columns, sorted(collect_by_id(deduplicated_df))) == (
        docs_df.columns,
        [0, 2, 3, 4],
    )


def test_rows_with_same_id_form_single_node(spark):
    rows = [
        (5, generate_prose(1, 40)),
        (5, generate_prose(2, 40)),
        (-3, generate_prose(1, 40)),
        (9, generate_prose(2, 41)),
    ]
    member_rows = jaccard_join(
        spark.createDataFrame(rows, DOCS_SCHEMA)
    ).members.collect()
    assert [row.component_id for row in member_rows] == [-3] * 4


def test_empty_input_returns_no_components(spark):
    result = jaccard_join(make_empty_docs_df(spark))
    assert result.members.collect() == result.links.collect() == []
