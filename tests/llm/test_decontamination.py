import pytest

from lakeferry.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    make_empty_docs_df,
    get_executed_plan,
    generate_prose,
    uses_python_udf,
)

# The questions below are synthetic test data.
QUESTION_TEMPLATE = (
    "Yesterday {0} walked {2} {4} to the mill with {1} and then {0} walked another {2} {4} "
    "before meeting {1} again, so how far is that in all after {3} trips?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Mara", "Tom", 12, 3, "miles")
REWRITTEN_QUESTION = QUESTION_TEMPLATE.format("Ines", "Olu", "4.5", "seven", "km")
SHORT_QUESTION = "what colour are ripe lemons?"
SHORT_SENTENCE_QUESTION = "The miller sells flour at dawn. The baker buys half of it. The cook takes the rest. Why?"
LEADING_NAME_TEMPLATE = (
    "{0} keeps bees behind the barn and {0} sells {1} jars of honey, but why {1}?"
)
RACE_QUESTION_TEMPLATE = "{0} ran {3} {5} in 20 minutes, {1} 8 {5} in {4} minutes and {2} 3 {5} in 11 minutes."
ITEMS_SCHEMA = "item_id long, text string"


def benchmark(spark):
    rows = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, SHORT_QUESTION),
        (3, "Add 2 and 3."),
        (4, None),
        (5, ""),
        (6, SHORT_SENTENCE_QUESTION),
        (7, LEADING_NAME_TEMPLATE.format("Mara", 9)),
        (None, "a"),
    ]
    return spark.createDataFrame(rows, ITEMS_SCHEMA)


def collect_matches_by_text(matches, texts):
    matches_by_id = {
        doc_id: (r.item_id, r.matched_words, r.changed_slots)
        for doc_id, r in collect_by_id(matches).items()
    }
    return {text: matches_by_id.get(doc_id) for doc_id, text in enumerate(texts)}


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_detects_only_copies_and_consistent_rewrites(spark, configure, broadcast_bytes):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    cases = {
        f"{generate_prose(1, 50)} {ORIGINAL_QUESTION} {generate_prose(2, 50)}": (
            1,
            31,
            0,
        ),
        ORIGINAL_QUESTION.upper().replace(" ", " \n"): (1, 31, 0),
        REWRITTEN_QUESTION: (1, 31, 5),
        " ".join(ORIGINAL_QUESTION.split()[5:18]): (1, 13, 0),
        ORIGINAL_QUESTION.replace("and then", "and, as I said, then"): (1, 31, 0),
        f"{ORIGINAL_QUESTION} " * 300: (1, 31, 0),
        f"so {SHORT_QUESTION} yellow": (2, 5, 0),
        " ".join(ORIGINAL_QUESTION.split()[5:17]): None,
        REWRITTEN_QUESTION.replace("4.5", "99", 1): None,
        REWRITTEN_QUESTION.replace("km", "yards", 1): None,
        REWRITTEN_QUESTION.replace("Ines", "Ada", 1): None,
        QUESTION_TEMPLATE.format("Ines", "Ines", 12, 3, "miles"): None,
        "Add 2 and 3.": (3, 4, 0),
        "Add 5 and 7.": (3, 4, 2),
        "Between 1990 and 1995.": None,
        **dict.fromkeys(EDGE_CASE_TEXTS),
    }
    docs = make_docs_df(spark, list(cases))
    matches = find_contamination(
        docs, benchmark(spark), max_broadcast_bytes=broadcast_bytes
    )
    assert collect_matches_by_text(matches, cases) == cases
    assert ("BroadcastHashJoin" in get_executed_plan(matches)) == bool(broadcast_bytes)
    assert not uses_python_udf(matches)


def test_detects_verbatim_passage_regardless_of_surrounding_slot_values(spark):
    cases = {
        SHORT_SENTENCE_QUESTION.replace("Why?", "The end."): (6, 17, 0),
        ORIGINAL_QUESTION.replace("12", "99", 1): (1, 27, 0),
        ORIGINAL_QUESTION.replace("miles", "km", 1): (1, 26, 0),
    }
    assert (
        collect_matches_by_text(
            find_contamination(make_docs_df(spark, cases), benchmark(spark)), cases
        )
        == cases
    )


def test_multi_word_value_fills_single_slot(spark):
    multi_word_rewrite = QUESTION_TEMPLATE.format(
        "Mary Ann", "Olu Ade", "twenty-five", "1 000", "km"
    )
    cases = {
        multi_word_rewrite: (1, 31, 5),
        f"Question: {LEADING_NAME_TEMPLATE.format('Ines', 40)} 2. Next": (7, 16, 2),
        multi_word_rewrite.replace("twenty-five", "twenty-six", 1): None,
        multi_word_rewrite.replace("Olu Ade", "Olu Obi", 1): None,
        "Ann " * 20_000: None,
    }
    assert (
        collect_matches_by_text(
            find_contamination(make_docs_df(spark, cases), benchmark(spark)), cases
        )
        == cases
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_detects_copies_and_rewrites_of_slot_heavy_items(spark, broadcast_bytes):
    original = (
        RACE_QUESTION_TEMPLATE.format("Tom", "Ann", "Joe", 5, 35, "km")
        + " Who was fastest?"
    )
    rewritten = (
        RACE_QUESTION_TEMPLATE.format("Ines", "Mary Lou", "Olu", 6, 40, "miles")
        + " Who was fastest?"
    )
    numbers = [str(n * n) for n in range(20)]
    items = [
        original,
        "What is 15% of 240 dollars?",
        ", ".join(numbers),
        "Who wrote Emma?",
    ]
    cases = {
        original: (0, 23, 0),
        original.upper(): (0, 23, 0),
        f"{generate_prose(1, 50)} Question: {original} {generate_prose(2, 50)}": (
            0,
            23,
            0,
        ),
        " ".join(original.split()[2:15]): (0, 13, 0),
        rewritten: (0, 23, 6),
        "Question: What is 15% of 240 dollars? 36": (1, 7, 0),
        "What is 20% of 300 euros?": (1, 7, 3),
        f"7 {' '.join(numbers)} 7": (2, 20, 0),
        " ".join(numbers[3:16]): (2, 13, 0),
        "Quiz: Who wrote Emma? Jane did.": (3, 3, 0),
        " ".join(original.split()[2:14]): None,
        rewritten.replace("miles", "yards", 1): None,
        "Olu 6 km in 30 minutes, Ada 9 km in 50 minutes.": None,
        " ".join(reversed(numbers)): None,
        "Then Olu wrote Ada a letter.": None,
        "5 km " * 10_000: None,
        **dict.fromkeys(EDGE_CASE_TEXTS),
    }
    items = spark.createDataFrame(list(enumerate(items)), ITEMS_SCHEMA)
    matches = find_contamination(
        make_docs_df(spark, cases), items, max_broadcast_bytes=broadcast_bytes
    )
    assert collect_matches_by_text(matches, cases) == cases


def test_drops_only_contaminated_rows(spark):
    docs = make_docs_df(spark, [ORIGINAL_QUESTION, None, "clean"])
    clean_docs = drop_contaminated(
        docs.union(docs), find_contamination(docs, benchmark(spark))
    )
    assert clean_docs.columns == docs.columns
    assert sorted(row.doc_id for row in clean_docs.collect()) == [1, 1, 2, 2]


def test_handles_duplicate_rows_and_empty_tables(spark):
    rewritten = QUESTION_TEMPLATE.format("Ines", "Olu", 1, 2, "km")
    docs = spark.createDataFrame(
        [(1, ORIGINAL_QUESTION), (1, ORIGINAL_QUESTION), (1, rewritten)], DOCS_SCHEMA
    )
    assert list(collect_by_id(find_contamination(docs, benchmark(spark)))) == [1]
    assert (
        find_contamination(docs, spark.createDataFrame([], ITEMS_SCHEMA)).collect()
        == []
    )
    assert (
        find_contamination(make_empty_docs_df(spark), benchmark(spark)).collect() == []
    )
