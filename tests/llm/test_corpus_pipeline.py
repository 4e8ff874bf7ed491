import numpy as np
import pytest

import corpus_pipeline
from tests.llm.support import apply_random_edits, generate_prose
from tests.llm.test_decontamination import (
    ORIGINAL_QUESTION,
    ITEMS_SCHEMA,
    QUESTION_TEMPLATE,
)
from tests.llm.test_packing import reference_token_ids

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, n_chars long, row string, `a.b` int, size int"
# The password below is a dummy test value.
TEXTS = {
    1: None,
    2: "",
    3: generate_prose(3, 200).replace(" ", " | "),
    4: generate_prose(4, 200),
    5: apply_random_edits(generate_prose(4, 200), 1, 2),
    6: f"{generate_prose(6, 80)} {QUESTION_TEMPLATE.format('Ines', 'Olu', 7, 2, 'km')}",
    7: f"{generate_prose(7, 80)} password=correct-horse end",
    8: generate_prose(8, 20_000),
    None: generate_prose(9, 200),
}
ROWS = [
    (doc_id, text, None, text and len(text) or None, "x", 1, 2)
    for doc_id, text in TEXTS.items()
]


@pytest.fixture
def tables(spark, tmp_path):
    """Provide a function that writes the given documents and a benchmark, returning their folder."""

    def write_tables(rows):
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        spark.createDataFrame([(1, ORIGINAL_QUESTION)], ITEMS_SCHEMA).write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write_tables


def test_packed_output_reflects_every_stage(spark, tables):
    token_ids_by_doc = {}
    for row in corpus_pipeline.run(spark, tables(ROWS * 2)).orderBy("start").collect():
        token_ids_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.ids, "<u4").tolist()
        )
    expected_texts = {
        4: TEXTS[4],
        7: TEXTS[7].replace("correct-horse", "[SECRET]"),
        8: TEXTS[8],
    }
    assert token_ids_by_doc == dict(
        zip(expected_texts, reference_token_ids(expected_texts.values()))
    )


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("quality_rules", [4, 5, 6, 7, 8] * 2),
        ("ngram_jaccard_join", [1, 2, 3, 4, 6, 7, 8]),
        ("benchmark_decontamination", [1, 2, 3, 4, 5, 7, 8] * 2),
        ("secret_scan", [1, 2, 3, 4, 5, 6, 7, 8] * 2),
    ],
)
def test_filter_stage_handles_edge_case_rows_and_preserves_columns(
    spark, tables, stage, kept
):
    folder = tables(ROWS * 2)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    rows = result.collect()
    assert (result.dtypes, sorted(row.doc_id for row in rows)) == (
        docs.dtypes,
        sorted(kept),
    )
    assert all(row.n_chars == len(row.text) for row in rows if row.text)
    assert {row[4:] for row in rows} == {("x", 1, 2)}


def test_empty_input_produces_empty_output(spark, tables):
    assert corpus_pipeline.run(spark, tables([])).collect() == []
