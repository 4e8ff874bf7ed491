import random
import re
from collections import Counter

from pyspark.sql import functions as F

from lakeferry.llm.quality_rules import (
    RULES,
    Rule,
    CascadeStep,
    apply_cascade,
    filter_passing,
    order_rules,
    plan_cascade,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    make_empty_docs_df,
    get_executed_plan,
    generate_prose,
    uses_python_udf,
    split_words,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def make_ordered_steps(rules):
    return [CascadeStep(rule, 1.0, 0.0) for rule in rules]


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    n_dup_lines = len(lines) - len(set(lines))
    return [
        len(words),
        sum(map(len, words)),
        len(symbols),
        n_dup_lines,
        len(repeated_positions),
    ]


def test_counts_match_reference_implementation(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("ab#  \n\n\r😀", k=rng.randrange(90))) for _ in range(200)
    ]
    texts = [*EDGE_CASE_TEXTS, "a a a", "a a a a", "ab c d a bc d", *random_texts]
    rows_by_id = collect_by_id(
        apply_cascade(
            make_docs_df(spark, texts), make_ordered_steps(RULES), COUNT_COLUMNS
        )
    )
    assert {
        i: [row[column] for column in COUNT_COLUMNS] for i, row in rows_by_id.items()
    } == dict(enumerate(map(plain_counts, texts)))


def test_each_rule_rejects_target_text_and_filtering_is_order_independent(spark):
    clean_text = generate_prose(1, 120)
    cases = {
        None: clean_text,
        "too_short": generate_prose(2, 49),
        "repeated_words": clean_text + " buy it now" * 41,
        "symbols": clean_text.replace(" ", "# "),
        "repeated_lines": clean_text + "\nMenu" * 4,
        "word_length": " ".join(word * 6 for word in clean_text.split()),
        "few_letters": " ".join(str(n * 37) for n in range(100, 200)),
        "shouting": clean_text.upper(),
    }
    docs_df = make_docs_df(spark, cases.values())
    rows_by_id = collect_by_id(apply_cascade(docs_df, make_ordered_steps(RULES)))
    assert [rows_by_id[i].rejected_by for i in range(len(cases))] == list(cases)
    for cascade in (make_ordered_steps(RULES[::-1]), plan_cascade(docs_df)):
        passing_df = filter_passing(docs_df, cascade)
        assert (passing_df.columns, list(collect_by_id(passing_df))) == (
            docs_df.columns,
            [0],
        )


def test_cascade_short_circuits_after_rejection(spark):
    raising_rule = Rule(
        "trap", lambda signals: F.assert_true(signals["n_words"] >= 50).isNotNull()
    )
    docs_df = make_docs_df(spark, [None, "few words", generate_prose(1, 50)])
    rows_by_id = collect_by_id(
        apply_cascade(docs_df, make_ordered_steps([RULES[0], raising_rule]))
    )
    assert [rows_by_id[i].kept for i in range(3)] == [False, False, True]


def test_orders_rules_by_marginal_rejections_per_unit_cost():
    rules = [Rule(name, None) for name in ("dear", "cheap", "shadowed", "idle")]
    outcome_counts = {
        (True, True, True, False): 30,
        (True, False, False, False): 20,
        (False,) * 4: 50,
    }
    steps = order_rules(rules, [10.0, 1.0, 2.0, 2.0], outcome_counts)
    assert [step.rule.name for step in steps] == ["cheap", "dear", "shadowed", "idle"]
    assert [step.rejected_share for step in steps] == [0.3, 20 / 70, 0, 0]


def test_orders_equally_selective_rules_by_measured_cost(spark):
    def slow_predicate(signals):
        digest = F.sha2(F.repeat(signals["text"], 20_000), 512)
        return (F.length(digest) > 0) & (signals["n_words"] < 50)

    docs_df = make_docs_df(spark, [generate_prose(n, 30 + n) for n in range(60)])
    cascade = plan_cascade(docs_df, [Rule("slow", slow_predicate), RULES[0]])
    assert [step.rule.name for step in cascade] == ["too_short", "slow"]


def test_handles_empty_input_and_duplicates_without_udf_or_shuffle(spark):
    cascade = plan_cascade(make_empty_docs_df(spark), RULES[:2])
    assert apply_cascade(make_empty_docs_df(spark), cascade).collect() == []
    result_df = apply_cascade(
        spark.createDataFrame([(1, generate_prose(1, 60))] * 2, DOCS_SCHEMA), cascade
    )
    assert [row.kept for row in result_df.collect()] == [True, True]
    assert not uses_python_udf(result_df) and "Exchange" not in get_executed_plan(
        result_df
    )
