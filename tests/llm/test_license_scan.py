import math
import re
from collections import Counter

import pytest

from lakeferry.llm.license_scan import scan_licenses
from lakeferry.llm.license_templates import TEMPLATES
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, generate_prose

FILES_SCHEMA = "doc_id long, path string, text string, folder string"
FULL_LICENSE_TEXTS = dict(reversed(TEMPLATES))


def run_license_scan(spark, files, **options):
    rows = [(n, path, text, "other") for n, (path, text) in enumerate(files)]
    rows_by_id = collect_by_id(
        scan_licenses(spark.createDataFrame(rows, FILES_SCHEMA), **options)
    )
    return [rows_by_id[n] for n in range(len(files))]


def make_file_with_header(license_text):
    # The copyright holder is fictitious.
    lines = [
        "Copyright 2020 Example Makers",
        "All rights reserved.",
        "",
        *license_text.splitlines(),
    ]
    return "".join(f"# {line.strip()}\n" for line in lines) + generate_prose(1, 300)


def test_files_use_declared_license_or_inherit_from_nearest_ancestor(spark):
    cases = {
        "app/LICENSE": (
            FULL_LICENSE_TEXTS["MIT"],
            "MIT",
            "license_file",
            "app/LICENSE",
        ),
        "/app//a/b/c.py": ("print()", "MIT", "inherited", "app/LICENSE"),
        "app/license.py": (None, "MIT", "inherited", "app/LICENSE"),
        "app/lib/COPYING": (
            FULL_LICENSE_TEXTS["GPL-2.0"],
            "GPL-2.0",
            "license_file",
            "app/lib/COPYING",
        ),
        "app/lib/x/y.c": ("", "GPL-2.0", "inherited", "app/lib/COPYING"),
        "app/library/y.c": ("", "MIT", "inherited", "app/LICENSE"),
        "app/own/licence.md": (
            "Ask us.",
            "NOASSERTION",
            "license_file",
            "app/own/licence.md",
        ),
        "app/own/z.c": ("", "NOASSERTION", "inherited", "app/own/licence.md"),
        "apple/x.py": (
            "My driving licence gives no rights to the road.",
            None,
            "none",
            None,
        ),
        "app/late.txt": (
            f"{generate_prose(2, 30_000)}\nLicensed under CC BY-NC 4.0.\n{generate_prose(3, 50)}",
            *("CC-BY-NC-4.0", "header", "app/late.txt"),
        ),
        None: ("", None, "none", None),
        **{
            f"odd{n}": (text, None, "none", None)
            for n, text in enumerate(EDGE_CASE_TEXTS)
        },
    }
    for license_id in (
        "BSD-2-Clause",
        "BSD-3-Clause",
        "Apache-2.0",
        "LGPL-2.1",
        "AGPL-3.0",
        "ISC",
    ):
        cases[f"app/{license_id}.py"] = (
            make_file_with_header(FULL_LICENSE_TEXTS[license_id]),
            license_id,
            "header",
            f"app/{license_id}.py",
        )
    for n, (license_id, text) in enumerate(TEMPLATES):
        cases[f"notices/{n}"] = (
            f"{generate_prose(n, 40)}\n\n{text}",
            license_id,
            "header",
            f"notices/{n}",
        )
    results = run_license_scan(
        spark, [(path, text) for path, (text, *_) in cases.items()]
    )
    assert {
        row.path: (row.license_id, row.origin, row.stated_in) for row in results
    } == {path: expected[1:] for path, expected in cases.items()}


def test_similarity_is_tf_idf_cosine_over_all_files(spark):
    templates = [
        ("A", "free licence for all all"),
        ("B", "free licence for all all"),
        ("C", "no"),
    ]
    texts = ["a free free licence for you", "for you", "for me", "nothing"]
    term_counts = [
        Counter(re.findall(r"\w+", text))
        for text in [*texts, *dict(templates).values()]
    ]

    def compute_tf_idf(counts):
        idf = {
            term: math.log(
                8 / (1 + sum(term in doc_counts for doc_counts in term_counts))
            )
            + 1
            for term in counts
        }
        weights = {
            term: (1 + math.log(count)) * idf[term] for term, count in counts.items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine = sum(
        weight * compute_tf_idf(term_counts[4]).get(term, 0)
        for term, weight in compute_tf_idf(term_counts[0]).items()
    )
    files = list(zip(["LICENSE", "x", "y/z", "y/w"], texts))
    results = run_license_scan(spark, files, templates=templates, threshold=0.1)
    assert [(row.license_id, row.similarity) for row in results] == [
        ("B", pytest.approx(cosine, abs=1e-6))
    ] * 4


@pytest.mark.parametrize(
    "settings, noticed", [({}, None), ({"legal_words": ["Nutzung"]}, "Frei")]
)
def test_supports_non_english_templates(spark, settings, noticed):
    # The license is fictitious.
    license_text = "Die Nutzung dieses Werks ist jedem ohne Entgelt gestattet."
    files = [
        ("a/COPYING", license_text),
        ("a/b.py", ""),
        ("c.py", f"# {license_text}\nprint()"),
    ]
    results = run_license_scan(
        spark, files, templates=[("Frei", license_text)], **settings
    )
    assert [row.license_id for row in results] == ["Frei", "Frei", noticed]


def test_handles_duplicate_rows_and_empty_input(spark):
    rows = [(1, "a", "All rights reserved.", None)] * 2 + [(None, "b", "", None)]
    results = scan_licenses(spark.createDataFrame(rows, FILES_SCHEMA)).collect()
    assert [row.license_id for row in results] == ["LicenseRef-Proprietary"] * 2
    assert scan_licenses(spark.createDataFrame([], FILES_SCHEMA)).collect() == []
