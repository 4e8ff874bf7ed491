import random
from datetime import datetime, timedelta

import pytest

from lakeferry.llm.url_filter import ACTIONS, filter_captures, build_validity_intervals
from tests.llm.support import collect_by_id, uses_python_udf

# All hosts and list entries are fictitious.
ENTRY_SCHEMA = """
    list_name string, pattern string, action string, listed_at timestamp_ntz,
    expires_at timestamp_ntz
"""
CAPTURE_SCHEMA = "page_id long, url string, fetched_at timestamp_ntz, pattern string"


def timestamp_at_day(day_offset):
    return (
        None
        if day_offset is None
        else datetime(2024, 1, 1) + timedelta(days=day_offset)
    )


def create_entries_df(spark, entries):
    return spark.createDataFrame(
        [
            (*entry[:3], timestamp_at_day(entry[3]), timestamp_at_day(entry[4]))
            for entry in entries
        ],
        ENTRY_SCHEMA,
    )


def run_url_filter(spark, captures, entries, **options):
    rows = [
        (n, url, timestamp_at_day(fetched_at), "other")
        for n, (url, fetched_at) in enumerate(captures)
    ]
    result_df = filter_captures(
        spark.createDataFrame(rows, CAPTURE_SCHEMA),
        create_entries_df(spark, entries),
        **options,
    )
    assert not uses_python_udf(result_df)
    rows_by_id = collect_by_id(result_df, "page_id")
    return [rows_by_id[n] for n in range(len(captures))]


def test_entries_are_valid_until_expired_or_superseded(spark):
    entries = [
        *[("a", "Bad.example.", "block", 0, None)] * 2,
        ("a", "*.unused.example", "unknown", 1, None),
        ("a", "http://bad.example/", "remove", 5, None),
        ("a", "bad.example", "BLOCK", 8, 9),
        ("a", "bad.example", "block", 8, 10),
        ("a", "bad.example", "block", 20, None),
        ("a", "bad.example", "allow", 20, None),
        (None, "bad.example", "block", 3, None),
        ("a", "late.example", "block", 7, 7),
        *(("a", None, "block", 1, None), ("a", "", "block", 1, None)),
        *(("a", "x.example", None, 1, None), ("a", "x.example", "block", None, None)),
    ]
    intervals_df = build_validity_intervals(create_entries_df(spark, entries))
    results = intervals_df.select(
        "list_name", "pattern", "valid_from", "valid_to", "action"
    ).collect()
    assert sorted(map(tuple, results)) == [
        ("", "bad.example", timestamp_at_day(3), None, "block"),
        ("a", "bad.example", timestamp_at_day(0), timestamp_at_day(5), "block"),
        ("a", "bad.example", timestamp_at_day(8), timestamp_at_day(10), "block"),
        ("a", "bad.example", timestamp_at_day(20), None, "allow"),
    ]


def test_most_specific_entry_active_at_fetch_time_takes_precedence(spark):
    entries = [
        ("abuse", "bad.example", "block", 10, 20),
        ("appeals", "bad.example/news", "allow", 15, None),
        ("abuse", "0.2.7", "block", 0, None),
        ("abuse", "[2001:db8::1]", "block", 0, None),
    ]
    cases = {
        ("https://bad.example", 9.999): None,
        ("https://bad.example", 10): "block",
        ("https://bad.example", 20): None,
        ("HTTP://me@WWW.Bad.Example.:8080/a?b=/news#c", 12): "block",
        ("https://bad.example/news/1", 14): "block",
        ("https://bad.example/news/1", 15): "allow",
        ("https://bad.example/newsletter", 15): "block",
        ("https://notbad.example", 15): None,
        ("https://bad.example.org/bad.example", 15): None,
        ("https://bad.example@good.example/", 15): None,
        ("http://192.0.2.7/", 15): None,
        ("http://[2001:db8::1]:80/", 15): "block",
        ("https://bad.example" + "/deep" * 20_000, 15): "block",
        ("https://bad.example", None): None,
        (None, 15): None,
        ("", 15): None,
    }
    results = run_url_filter(spark, list(cases), entries)
    assert [row.action for row in results] == list(cases.values())
    assert [row.blocked for row in results] == [
        action == "block" for action in cases.values()
    ]


def get_reference_verdict(entries, url, fetched_at):
    """Replay the list history up to the fetch time and match each active entry against the URL."""

    def get_precedence(entry):
        return entry[3], ACTIONS.index(entry[2]), entry[4] is None, entry[4] or 0

    latest_entries = {
        entry[:2]: entry
        for entry in sorted(entries, key=get_precedence)
        if entry[3] <= fetched_at
    }
    host, _, path = url.partition("/")
    active_matches = []
    for _, pattern, action, _, expires_at in latest_entries.values():
        domain, _, path_prefix = pattern.partition("/")
        path_matches = f"{path}/".startswith(path_prefix and f"{path_prefix}/")
        url_matches = f".{host}".endswith(f".{domain}") and path_matches
        if (
            url_matches
            and action != "remove"
            and (expires_at is None or fetched_at < expires_at)
        ):
            active_matches.append((len(domain), len(path_prefix), action == "block"))
    return len(active_matches), bool(active_matches) and max(active_matches)[2]


@pytest.mark.parametrize("days", [1, 1000])
def test_verdicts_match_history_replay(spark, days):
    rng = random.Random(days)

    def generate_url():
        host = rng.choice(["", "w.", "x.w."]) + "a.example"
        return host + rng.choice(["", "/p", "/p/q", "/pq"])

    entries = [
        (
            rng.choice("lm"),
            generate_url(),
            rng.choice(ACTIONS),
            listed_at,
            rng.choice([None, listed_at + n % 9]),
        )
        for n, listed_at in enumerate(rng.choices(range(60), k=300))
    ]
    captures = [(generate_url(), rng.randrange(-5, 70)) for _ in range(400)]
    results = run_url_filter(spark, captures, entries, period=timedelta(days=days))
    expected = [get_reference_verdict(entries, *capture) for capture in captures]
    assert [(row.n_entries, row.blocked) for row in results] == expected


def test_empty_lists_block_nothing_and_empty_captures_return_no_rows(spark):
    assert [row.blocked for row in run_url_filter(spark, [("a.example", 1)], [])] == [
        False
    ]
    assert run_url_filter(spark, [], [("l", "a.example", "block", 0, None)]) == []
