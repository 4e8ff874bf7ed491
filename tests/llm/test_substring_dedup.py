import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakeferry.llm import substring_dedup
from lakeferry.llm.blocks import BlockedCorpus
from lakeferry.llm.substring_dedup import find_segments, remove_repeats
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    apply_random_edits,
    make_docs_df,
    make_empty_docs_df,
    generate_prose,
)


def reference_substring_dedup(rows, width):
    seen_windows, results = set(), []
    for doc_id, data in sorted(
        (doc_id, (text or "").encode()) for doc_id, text in rows
    ):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen_windows:
                removal_mask[start : start + width] = b"\1" * width
            seen_windows.add(data[start : start + width])
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return sorted(results)


def run_substring_dedup(docs_df, **options):
    rows = remove_repeats(docs_df, **options).collect()
    return sorted(
        (row.doc_id, row.n_bytes, [*map(tuple, row.removed)], bytes(row.kept))
        for row in rows
    )


def test_matches_reference_on_duplicates_shared_passages_and_edge_cases(spark):
    base_text = generate_prose(1, 400)
    passage = generate_prose(2, 60)
    text_100_bytes = "é" + "".join(random.Random(1).choices("abcdefgh", k=98))
    texts = [
        *EDGE_CASE_TEXTS,
        *[base_text] * 3,
        *(apply_random_edits(base_text, seed, 8) for seed in range(10)),
        *(
            f"{generate_prose(n, 30)} {passage} {generate_prose(-n - 99, 30)}"
            for n in range(10, 25)
        ),
        EDGE_CASE_TEXTS[-1][30_000:70_000],
        f"{generate_prose(3, 40)} between {generate_prose(3, 40)}",
        *(text_100_bytes, f"<{text_100_bytes}>", f"({text_100_bytes[:-1]})"),
        *(passage[:60], passage[60:120]),
    ]
    assert run_substring_dedup(make_docs_df(spark, texts)) == reference_substring_dedup(
        enumerate(texts), 100
    )


@pytest.mark.parametrize("width, max_group", [(1, 1000), (9, 1000), (9, 3)])
def test_dense_overlapping_repeats_with_duplicate_ids(spark, width, max_group):
    rng = random.Random(width)
    rows = [(rng.randint(-9, 30), "".join(rng.choices("aaé", k=n))) for n in range(50)]
    rows += rows[-5:]
    results = run_substring_dedup(
        spark.createDataFrame(rows, DOCS_SCHEMA), width=width, max_group=max_group
    )
    assert results == reference_substring_dedup(rows, width)


def test_text_output_respects_utf8_character_boundaries(spark):
    # In UTF-8, "é" and "ĩ" share their last byte, and "ä" and "ö" share their first byte.
    passage = generate_prose(1, 30)
    docs_df = make_docs_df(spark, [f"é{passage}ä", f"ĩ{passage}ö", None, ""])
    assert run_substring_dedup(docs_df)[1][3] == b"\xc4\xb6"
    rows_by_id = collect_by_id(remove_repeats(docs_df, as_text=True))
    assert [rows_by_id[n].kept for n in range(4)] == [f"é{passage}ä", "ĩö", "", ""]
    assert [*map(tuple, rows_by_id[1].removed)] == [(2, 2 + len(passage.encode()))]


def test_segments_cover_every_window_once_across_hash_batches(monkeypatch):
    texts = pa.array(
        [generate_prose(1, 300), "", "short", "ab" * 200, generate_prose(2, 50)]
    )
    single_batch_segments = find_segments(texts, 100)
    monkeypatch.setattr(substring_dedup, "HASHED_AT_ONCE", 64)
    assert [column.tolist() for column in find_segments(texts, 100)] == [
        column.tolist() for column in single_batch_segments
    ]
    n_windows = sum(max(len(text.as_py().encode()) - 99, 0) for text in texts)
    assert (
        single_batch_segments.ends - single_batch_segments.starts - 99
    ).sum() == n_windows


def test_splits_skewed_anchors_for_line_shared_by_all_documents(spark):
    docs_df = make_docs_df(
        spark,
        [
            f"{generate_prose(n, 12)} {generate_prose('line', 9)} {generate_prose(n + 999, 12)}"
            for n in range(90)
        ],
    )
    shared_df = substring_dedup._find_shared_segments(
        BlockedCorpus.of(docs_df), 100, max_group=40
    )
    frequent_df = shared_df.filter("is_frequent AND content IS NOT NULL")

    def get_max_group_size(segments_df):
        sizes_df = segments_df.groupBy("anchor").agg(F.count("content").alias("size"))
        return sizes_df.agg(F.max("size")).first()[0] or 0

    assert get_max_group_size(frequent_df) > 40
    assert (
        max(
            map(
                get_max_group_size,
                substring_dedup._split_skewed_anchors(frequent_df, 100, 40),
            )
        )
        <= 40
    )


def test_handles_empty_input_and_null_text(spark):
    assert run_substring_dedup(make_empty_docs_df(spark)) == []
    assert run_substring_dedup(make_docs_df(spark, [None])) == [(0, 0, [], b"")]
