"""Test that file jobs are idempotent when tasks fail after doing their work and are retried."""

import pytest
from pyspark import TaskContext

from lakeferry import schemas
from lakeferry.jobs.dumps import export_dumps, rewrite_dump_tree
from lakeferry.jobs.trees import copy_trees
from lakeferry.sources import tasks
from tests.support import create_df, make_tree, read_tree, to_sorted_tuples

FILES = {f"/{n % 3}/{n}.sql": b"LOCATION 'dbfs:/t'\n" * n for n in range(12)}


@pytest.fixture(autouse=True)
def first_attempts_are_lost(monkeypatch, tmp_path_factory):
    original_batches = tasks._batches
    failure_marker = tmp_path_factory.mktemp("losses") / "lost"

    def fail_first_attempt(rows, schema):
        results = list(original_batches(rows, schema))
        if results and TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise ConnectionError("the executor is gone")
        yield from results

    monkeypatch.setattr(tasks, "_batches", fail_first_attempt)
    yield
    assert failure_marker.exists()


def test_retried_tree_copy_reports_first_attempt_outcomes(spark, tmp_path):
    source = make_tree(tmp_path / "source", FILES)
    target = make_tree(tmp_path / "target", {"/1/1.sql": b"old"})
    outcomes = dict(
        to_sorted_tuples(copy_trees(spark, source, target), "file_path", "outcome")
    )
    assert outcomes == {**dict.fromkeys(FILES, "added"), "/1/1.sql": "replaced"}
    assert read_tree(target) == FILES


def test_retried_dump_rewrite_does_not_duplicate_splits(spark, tmp_path):
    source = make_tree(tmp_path / "source", FILES)
    output = str(tmp_path / "output")
    rewrite_dump_tree(spark, source, output, "dbfs", "s3a", piece_bytes=100)
    assert read_tree(output) == {
        path: content.replace(b"dbfs", b"s3a") for path, content in FILES.items()
    }


def test_retried_dump_export_does_not_duplicate_statements(spark, tmp_path):
    ddl_df = create_df(spark, schemas.CATALOG_DDLS, ("d", "b", "B"), ("d", "a", "A"))
    export_dumps(ddl_df, str(tmp_path))
    assert read_tree(tmp_path) == {"/d.sql": b"A;\nB;\n"}
