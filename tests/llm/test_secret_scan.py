import random
import re
import string

import pytest

from lakeferry.llm.secret_scan import (
    build_labelled_samples,
    redact_secrets,
    scan_secrets,
    train_randomness_model,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    make_empty_docs_df,
    generate_prose,
)

# All credentials in this file are fake test values.
FAKE_AWS_ACCESS_KEY = "AKIA" + "Q7ZX" * 4
HEX_TOKEN = "3fa9c07be1d24856a0b9ce17"
HIGH_ENTROPY_TOKEN = "qZ8vK2xW9pLm4Rt7YbN3cJ6hF"


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_docs_df(spark, [generate_prose(seed, 400) for seed in range(100)])
    return train_randomness_model(build_labelled_samples(docs_df))


def spans(spark, model, texts):
    rows_by_id = collect_by_id(scan_secrets(make_docs_df(spark, texts), model))
    assert len(rows_by_id) == len(texts)
    return [[span[:3] for span in rows_by_id[i].spans] for i in range(len(texts))]


def test_reports_code_point_offsets_for_known_patterns_and_random_tokens(spark, model):
    cases = {
        "😀 PassWord : 'abcdef'": [("assign", 2, 20)],
        "password=abcde": [],
        "token=token:abcdef": [],
        "paſſword=abcdef toKen=abcdef": [],
        f'api_key"="{HEX_TOKEN}"': [("assign", 0, 34), ("hex", 10, 34)],
        f"é {FAKE_AWS_ACCESS_KEY} {FAKE_AWS_ACCESS_KEY[:-1]}": [("access", 2, 22)],
        f"{HEX_TOKEN}.": [("hex", 0, 24)],
        f"Bearer {HIGH_ENTROPY_TOKEN}": [("random", 7, 32)],
        "banetiro_sulame_kidofu_serhan": [],
    }
    assert spans(spark, model, list(cases)) == list(cases.values())


def test_model_distinguishes_unseen_random_strings_from_identifiers(model):
    rng = random.Random(3)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_lowercase,
        "0123456789ABCDEF",
    ]
    random_keys = [
        "".join(rng.choices(rng.choice(alphabets), k=32)) for _ in range(600)
    ]
    words = [
        word
        for word in generate_prose("unseen", 9000).lower().split()
        if word.isascii()
    ]
    identifiers = [
        rng.choice("_-/").join(rng.sample(words, 5)).replace(".", "")
        for _ in range(600)
    ]
    assert sum(model.evidence(key) >= 20 for key in random_keys) >= 594
    assert not any(model.evidence(identifier) >= 20 for identifier in identifiers)


def test_detects_and_redacts_short_random_tokens(spark, model):
    # The keys and the connection URL are fake test values.
    templates = ["Bearer {}", "postgres://app:{}@db", "😀 {}"]
    texts = [
        template.format(HIGH_ENTROPY_TOKEN[:length])
        for template, length in zip(templates, (16, 16, 10))
    ]
    expected = [[("random", 7, 23)], [("random", 15, 31)], [("random", 2, 12)]]
    assert spans(spark, model, texts) == expected
    redacted_by_id = collect_by_id(redact_secrets(make_docs_df(spark, texts), model))
    assert [redacted_by_id[n].text for n in range(3)] == [
        template.format("[SECRET]") for template in templates
    ]


@pytest.mark.parametrize("min_evidence", [-5, 4, 20])
def test_random_token_detection_depends_only_on_evidence_score(model, min_evidence):
    random_chars = random.Random(5).choices(
        string.ascii_letters + string.digits + "+/_-  .é😀", k=70_000
    )
    for text in ("", "é", "".join(random_chars) + generate_prose(1, 500)):
        tokens = re.finditer("[A-Za-z0-9+/_-]+", text)
        expected = [
            token.span() for token in tokens if model.evidence(token[0]) >= min_evidence
        ]
        assert list(model.random_tokens(text, min_evidence)) == expected


def test_no_false_positives_on_edge_cases_or_prose(spark, model):
    texts = [text for text in EDGE_CASE_TEXTS if text != "x" * 3000]
    assert spans(spark, model, texts) == [[]] * len(texts)


def test_repeated_characters_are_not_flagged_as_random(spark, model):
    assert spans(spark, model, ["x" * 3000, "-" * 80, "0" * 23, "Qz" * 40]) == [[]] * 4


def test_redaction_masks_only_secrets_and_rescan_finds_none(spark, model):
    docs_df = make_docs_df(
        spark,
        [
            None,
            "plain",
            f'token = "{HEX_TOKEN}" and {HIGH_ENTROPY_TOKEN}, {FAKE_AWS_ACCESS_KEY}',
        ],
    )
    redacted_df = redact_secrets(docs_df, model)
    texts = {doc_id: row.text for doc_id, row in collect_by_id(redacted_df).items()}
    assert texts == {
        0: None,
        1: "plain",
        2: 'token = "[SECRET]" and [SECRET], [SECRET]',
    }
    assert redacted_df.columns == docs_df.columns
    assert scan_secrets(redacted_df, model).filter("size(spans) > 0").isEmpty()


def test_detects_known_patterns_in_duplicate_rows_with_untrained_model(spark):
    untrained_model = train_randomness_model(
        build_labelled_samples(make_empty_docs_df(spark))
    )
    assert scan_secrets(make_empty_docs_df(spark), untrained_model).collect() == []
    duplicated_df = spark.createDataFrame(
        [(1, f"{HIGH_ENTROPY_TOKEN} {HEX_TOKEN}")] * 2, DOCS_SCHEMA
    )
    results = scan_secrets(duplicated_df, untrained_model).collect()
    assert [[span.kind for span in row.spans] for row in results] == [["hex"], ["hex"]]


def test_training_accepts_hand_labelled_samples_with_nulls(spark):
    rows = [
        ("abab", False),
        ("xyxy", True),
        ("é😀", False),
        (None, True),
        ("ab", None),
        ("", True),
    ]
    samples_df = spark.createDataFrame(rows * 20, "value string, is_random boolean")
    model = train_randomness_model(samples_df, order=1)
    assert model.evidence("abab") < 0 < model.evidence("xyxy")
