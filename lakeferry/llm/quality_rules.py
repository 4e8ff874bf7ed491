"""Heuristic quality rules, run as a cascade that stops at the first rule to reject a text.

Rule order affects evaluation cost but never whether a text is kept. ``plan_cascade`` profiles the
rules on a sample and orders them by rejections per second, which is the greedy ordering for
pipelined filters of Babu et al. (SIGMOD 2004). Every rule is a built-in row-level expression:
there is no shuffle and no Python on the executors.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.documents import (
    WORD,
    drop_null_ids,
    let,
    sample_rows,
    select_texts,
    sanitized_text,
)
from lakeferry.scratch import materialize

SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 3
TIMER_RESOLUTION = 0.005


class Rule(NamedTuple):
    """A named rejection predicate over the output of ``build_signals``. Null does not reject."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


class CascadeStep(NamedTuple):
    """A rule in a cascade, with its cost and rejection rate as measured on the sample."""

    rule: Rule
    seconds: float
    rejected_share: float


BASE_RULES = (
    Rule("too_short", lambda s: s["n_words"] < 50),
    Rule("repeated_words", lambda s: 100 * s["n_repeat_words"] > 50 * s["n_words"]),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda s: 10 * s["n_symbols"] > s["n_words"]),
    Rule("repeated_lines", lambda s: 2 * s["n_dup_lines"] > s["n_lines"]),
    Rule(
        "word_length",
        lambda s: ~s["word_chars"].between(2 * s["n_words"], 12 * s["n_words"]),
    ),
    Rule("few_letters", lambda s: 10 * s["n_letter_words"] < 7 * s["n_words"]),
    Rule("shouting", lambda s: 2 * s["n_capitals"] > s["word_chars"]),
)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a duplicate n-gram. Sorting makes equal n-grams adjacent."""

    def hash_ngram(start: Column) -> Column:
        ngram_words = (words[start + offset] for offset in range(REPEAT_WINDOW))
        return F.struct(F.xxhash64(*ngram_words).alias("key"), start.alias("start"))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_ngram = F.get(ngrams, index - 1)
            next_ngram = F.get(ngrams, index + 1)
            return (ngram["key"] == prev_ngram["key"]) | (
                ngram["key"] == next_ngram["key"]
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(starts, count_new_words), F.lit(0), lambda total, n: total + n
        )

    last_start = F.size(words) - REPEAT_WINDOW
    ngrams = F.sort_array(F.transform(F.sequence(F.lit(0), last_start), hash_ngram))
    return F.when(
        last_start > 0, let(let(ngrams, find_duplicate_starts), count_covered_words)
    ).otherwise(0)


def build_signals(text: Column, words: Column) -> dict[str, Column]:
    """Build the signals available to rules: the ``text``, its ``words``, and counts of type long."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_letter_words": F.size(F.filter(words, lambda word: word.rlike(r"\p{L}"))),
        "n_lines": F.size(lines),
        "n_dup_lines": let(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": _count_repeated_words(words),
    }
    return {"text": text, "words": words} | {
        name: n.cast("long") for name, n in counts.items()
    }


def _words() -> Column:
    return F.regexp_extract_all(sanitized_text(), F.lit(WORD), 0)


def _time_condition(sample: DataFrame, condition: Column) -> float:
    count_df = sample.agg(F.count_if(condition))
    start_time = time.perf_counter()
    count_df.collect()
    return time.perf_counter() - start_time


def order_rules(
    rules: Sequence[Rule],
    seconds: Sequence[float],
    outcome_counts: Mapping[tuple[bool, ...], int],
) -> list[CascadeStep]:
    """Greedily order rules by how many of the remaining texts they reject per second.

    ``outcome_counts`` counts texts by which rules reject them, so a rule gets no credit for texts
    that an earlier one already rejected. Ties are broken by lower cost and then by input order.
    """
    steps, remaining = [], list(range(len(rules)))
    while remaining:
        rejected_counts = {
            i: sum(n for hits, n in outcome_counts.items() if hits[i])
            for i in remaining
        }
        *_, best = min(
            (-n / seconds[i], seconds[i], i) for i, n in rejected_counts.items()
        )
        rejection_rate = rejected_counts[best] / max(sum(outcome_counts.values()), 1)
        steps.append(CascadeStep(rules[best], seconds[best], rejection_rate))
        outcome_counts = {
            hits: n for hits, n in outcome_counts.items() if not hits[best]
        }
        remaining.remove(best)
    return steps


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = 500
) -> list[CascadeStep]:
    """Order ``rules`` by their cost and selectivity on about ``sample_size`` documents."""
    sample = sample_rows(select_texts(docs), sample_size).select(
        "text", _words().alias("words")
    )
    sample = materialize(sample.repartition(1))
    signals = build_signals(F.col("text"), F.col("words"))
    conditions = [F.coalesce(rule.rejects(signals), F.lit(False)) for rule in rules]
    outcome_rows = sample.groupBy(F.array(*conditions).alias("hits")).count().collect()
    overhead = _time_condition(sample, F.octet_length("text") < F.size("words"))
    seconds = [
        max(_time_condition(sample, cond) - overhead, TIMER_RESOLUTION)
        for cond in conditions
    ]
    return order_rules(
        rules, seconds, {tuple(hits): count for hits, count in outcome_rows}
    )


def _build_verdict(cascade: Sequence[CascadeStep], report: Sequence[str]) -> Column:
    """Build a struct of the reported signals and ``rejected_by``. Rules reuse reported signals."""

    def evaluate_cascade(words: Column) -> Column:
        signal_exprs = build_signals(sanitized_text(), words)

        def build_result(reported: Column) -> Column:
            signals = signal_exprs | {name: reported[name] for name in report}
            rejections = [
                F.when(step.rule.rejects(signals), step.rule.name) for step in cascade
            ]
            rejected_by = F.coalesce(*rejections, F.lit(None).cast("string")).alias(
                "rejected_by"
            )
            return F.struct(
                *(signals[name].alias(name) for name in report), rejected_by
            )

        return let(
            F.struct(*(signal_exprs[name].alias(name) for name in report)), build_result
        )

    return let(_words(), evaluate_cascade)


def apply_cascade(
    docs: DataFrame, cascade: Sequence[CascadeStep], report: Sequence[str] = ()
) -> DataFrame:
    """Return ``doc_id``, the signals in ``report``, ``rejected_by`` and ``kept`` for each row.

    ``rejected_by`` names the first rule that rejects the text; later rules are not evaluated. A
    null or empty text has no words and all its counts are 0. Duplicate rows are evaluated
    independently.
    """
    verdicts = select_texts(docs).select(
        "doc_id", _build_verdict(cascade, report).alias("verdict")
    )
    return verdicts.select(
        "doc_id", "verdict.*", F.isnull("verdict.rejected_by").alias("kept")
    )


def filter_passing(docs: DataFrame, cascade: Sequence[CascadeStep]) -> DataFrame:
    """Return the rows of ``docs`` that pass every rule, preserving all columns."""
    return drop_null_ids(docs).filter(
        _build_verdict(cascade, ())["rejected_by"].isNull()
    )
