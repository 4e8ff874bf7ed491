"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

DOCS_SCHEMA = "doc_id long, text string"
SYLLABLES = "ba ne ti ro su la me ki do fu ser han mor tél über ña".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_prose(seed, n_words):
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng, words = random.Random(seed), []
    while len(words) < n_words:
        sentence = [
            "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(12)
        ]
        words += [sentence[0].capitalize(), *sentence[1:-1], sentence[-1] + "."]
    return " ".join(words[:n_words])


def apply_random_edits(text, seed, n_edits):
    """Return ``text`` with up to ``n_edits`` random word substitutions, deletions or insertions."""
    rng, words = random.Random(seed), text.split(" ")
    for edit_index in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [
            f"new{seed}x{edit_index}"
        ] * rng.randint(0, 1)
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Ünï çödé 😀 \x00   \x1c words\r\n",
    "a " * 400,
    "x" * 3000,
    generate_prose("long", 30_000),
]


def make_docs_df(spark, texts, n_partitions=3):
    """Build numbered documents, plus a null-ID row and columns whose names operators also use."""
    df = spark.createDataFrame(
        [*enumerate(texts), (None, generate_prose("no id", 80))], DOCS_SCHEMA
    )
    conflicting_columns = "block size words spans start row place kept key path leader worker verdict".split()
    return df.selectExpr(
        "*", *(f"'other' AS {name}" for name in conflicting_columns)
    ).coalesce(n_partitions)


def make_empty_docs_df(spark):
    return spark.createDataFrame([], DOCS_SCHEMA)


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df):
    return bool(re.search("EvalPython|InPandas|InArrow", get_executed_plan(df)))
