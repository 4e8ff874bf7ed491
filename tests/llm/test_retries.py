"""Test that block operators return the same result when every task fails after processing and is retried."""

import pytest
from pyspark import TaskContext

from lakeferry.llm import blocks
from lakeferry.llm.backoff_lm import score_documents
from lakeferry.llm.jaccard_join import jaccard_join
from lakeferry.llm.substring_dedup import remove_repeats
from tests.llm.support import (
    collect_by_id,
    apply_random_edits,
    make_docs_df,
    generate_prose,
)


def near_duplicates(docs):
    return jaccard_join(docs).members


@pytest.mark.parametrize("operator", [score_documents, remove_repeats, near_duplicates])
def test_results_are_independent_of_task_retries_and_partitioning(
    spark, tmp_path, monkeypatch, operator
):
    docs = make_docs_df(
        spark,
        [apply_random_edits(generate_prose(n % 7, 150), n, n % 5) for n in range(60)],
    )
    expected = collect_by_id(operator(docs))
    original_table_maker = blocks.table_maker
    failure_marker = tmp_path / "lost"

    def flaky_table_maker(schema):
        make_table = original_table_maker(schema)

        def fail_on_first_attempt(columns):
            if TaskContext.get().attemptNumber() == 0:
                failure_marker.touch()
                raise ConnectionError("the executor is gone")
            return make_table(columns)

        return fail_on_first_attempt

    monkeypatch.setattr(blocks, "table_maker", flaky_table_maker)
    assert collect_by_id(operator(docs.repartition(5))) == expected
    assert failure_marker.exists()
