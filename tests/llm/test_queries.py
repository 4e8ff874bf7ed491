"""Test the corpus queries on the sample tables against SQL or Python reference implementations."""

import hashlib
import re
import zlib

import pytest

from lakeferry.llm import equivalent_sql, queries
from tests.llm.support import collect_by_id
from tests.llm.test_packing import reference_token_ids
from tests.llm.test_substring_dedup import reference_substring_dedup
from tests.support import assert_matches_sql, run_sql, get_sample_inventory_dir


@pytest.fixture(scope="module")
def data_dir():
    return get_sample_inventory_dir("sf0.01")


def query_as_dict(sql, data_dir):
    return dict(zip(*run_sql(sql, data_dir).to_pydict().values()))


@pytest.fixture(scope="module")
def texts(data_dir):
    return query_as_dict("SELECT doc_id, text FROM documents", data_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.quality_rules, equivalent_sql.QUALITY_VERDICTS),
        (queries.ngram_jaccard_join, equivalent_sql.NEAR_DUPLICATE_COMPONENTS),
    ],
    ids=["quality_rules", "ngram_jaccard_join"],
)
def test_query_matches_equivalent_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_secret_scan(spark, data_dir, texts):
    keyword_pattern = "password|passwd|secret|token|api_?key"
    secret_patterns = {
        "assign": (
            rf"""(?ia)(?:{keyword_pattern})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    rows_by_id = collect_by_id(queries.secret_scan(spark, data_dir))
    assert rows_by_id.keys() == texts.keys() and any(
        row.spans for row in rows_by_id.values()
    )
    for doc_id, text in texts.items():
        spans = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, (pattern, min_length)) in enumerate(
                secret_patterns.items()
            )
            for match in re.finditer(pattern, text)
            if len(match[1]) >= min_length
        )
        serialized_spans = ",".join(span[2] for span in spans)
        counts = [sum(span[1] == rank for span in spans) for rank in range(3)]
        assert rows_by_id[doc_id][1:] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )


def test_substring_dedup(spark, data_dir, texts):
    assert sorted(map(tuple, queries.substring_dedup(spark, data_dir).collect())) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in reference_substring_dedup(
            texts.items(), 100
        )
    ]


def test_harmonic_packing(spark, data_dir, texts):
    token_ids_by_doc = dict(zip(texts, reference_token_ids(texts.values())))
    chunks = queries.harmonic_packing(spark, data_dir).collect()
    for chunk in chunks:
        expected_ids = token_ids_by_doc[chunk.doc_id][
            chunk.start : chunk.start + chunk.length
        ]
        assert chunk.ids_crc32 == zlib.crc32(
            b"".join(token_id.to_bytes(4, "little") for token_id in expected_ids)
        )
    n_tokens = sum(map(len, token_ids_by_doc.values()))
    assert sum(chunk.length for chunk in chunks) == n_tokens
    assert 2048 * len({chunk.sequence_id for chunk in chunks}) < 1.01 * n_tokens


def test_quality_classifier_recall_on_held_out_labels(spark, data_dir, texts):
    rows_by_id = collect_by_id(queries.quality_classifier(spark, data_dir))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert rows_by_id.keys() == texts.keys()
    assert {
        doc_id for doc_id, row in rows_by_id.items() if row.held_out
    } == held_out_ids
    labels = query_as_dict("SELECT doc_id, quality FROM labels", data_dir)
    for label in (0, 1):
        class_doc_ids = [
            doc_id for doc_id in held_out_ids if labels.get(doc_id) == label
        ]
        assert sum(
            rows_by_id[doc_id].predicted == label for doc_id in class_doc_ids
        ) > 0.9 * len(class_doc_ids)


def test_backoff_scoring_gives_high_quality_text_lower_perplexity(spark, data_dir):
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    scores_df = queries.backoff_scoring(spark, data_dir).join(labels_df, "doc_id")
    medians = dict(scores_df.groupBy("quality").agg({"perplexity": "median"}).collect())
    assert 2 * medians[1] < medians[0]


def test_benchmark_decontamination_finds_exactly_the_quoted_items(spark, data_dir):
    sql = "SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    matches_df = queries.benchmark_decontamination(spark, data_dir)
    assert_matches_sql(matches_df.select("doc_id", "item_id"), sql, data_dir)
