"""Tests for the temporal URL list join against a reference that replays the lists per capture."""

import random
import re

from kerbline.llm.url_lists import (
    drop_blocked,
    flag_blocked_captures,
    build_validity_intervals,
)
from tests.llm.support import table
from tests.support import at, get_executed_plan, collect_sorted_tuples

ENTRIES_SCHEMA = "list_name string, pattern string, action string, listed_at timestamp, expires_at timestamp"
CAPTURES_SCHEMA = "id int, url string, fetched_at timestamp"


def test_builds_validity_intervals_from_entries(spark):
    rows = [
        ("a", "*.Bad.example", "block", at(1), None),
        ("a", "bad.example.", "remove", at(3), None),
        ("a", "http://bad.example/", "allow", at(5), None),
        ("a", "bad.example", " BLOCK", at(5), at(6)),
        ("a", "bad.example", "block", at(5), at(7)),
        ("a", "bad.example", "allow", at(8), at(8)),
        *[(None, "bad.example/x/", "allow", at(2), None)] * 2,
        *[("a", None, "block", at(1), None), ("a", "/x", "block", at(1), None)],
        *[("a", "b", "block", None, None), ("a", "b", None, at(1), None)],
    ]
    assert collect_sorted_tuples(
        build_validity_intervals(table(spark, ENTRIES_SCHEMA, rows))
    ) == [
        ("bad.example", "a", "block", at(1), at(3)),
        ("bad.example", "a", "block", at(5), at(7)),
        ("bad.example/x", "", "allow", at(2), None),
    ]


def test_blocked_flags_match_reference_replay(spark, any_slicing):
    rng = random.Random(0)
    actions = ["remove", "allow", "block"]
    hosts = ["hot.example"] * 4 + [
        "a.hot.example",
        "b.a.hot.example",
        "shot.example",
        "example",
    ]

    def sample_url_parts():
        return rng.choice(hosts), rng.choice(["", "", "/x", "/x/y", "/xy"])

    entries = [
        (
            rng.choice("pq"),
            sample_url_parts(),
            rng.choice(actions),
            hour,
            hour + rng.choice([0, 3, 99]),
        )
        for hour in rng.choices(range(40), k=200)
    ]
    captures = [
        (sample_url_parts(), rng.choice([20, rng.randrange(-2, 45)]))
        for _ in range(400)
    ]

    def evaluate_rules(host, path, hour):
        latest = {}
        for name, (domain, prefix), action, start, end in entries:
            if f".{host}".endswith(f".{domain}") and f"{path}/".startswith(
                f"{prefix}/"
            ):
                if start <= hour:
                    key = (name, domain, prefix)
                    entry = (start, actions.index(action), end)
                    latest[key] = max(entry, latest.get(key, entry))
        active_rules = [
            (domain.count("."), prefix.count("/"), action, name, domain + prefix)
            for (name, domain, prefix), (_, action, end) in latest.items()
            if action and hour < end
        ]
        *_, action, name, rule = max(active_rules, default=(0, None, None))
        return actions[action] == "block", name, rule

    entry_rows = [
        (name, "".join(parts), action, at(start), at(end))
        for name, parts, action, start, end in entries
    ]
    capture_rows = [
        (n, f"https://{''.join(parts)}", at(hour))
        for n, (parts, hour) in enumerate(captures)
    ]
    flagged_df = flag_blocked_captures(
        table(spark, CAPTURES_SCHEMA, capture_rows),
        table(spark, ENTRIES_SCHEMA, entry_rows),
    )
    expected = [
        (n, *evaluate_rules(*parts, hour)) for n, (parts, hour) in enumerate(captures)
    ]
    assert (
        collect_sorted_tuples(flagged_df, "id", "blocked", "list_name", "rule")
        == expected
    )
    assert not re.search("Python|Arrow|NestedLoop", get_executed_plan(flagged_df))


def test_drop_blocked_normalizes_urls_and_keeps_invalid_or_unmatched_captures(spark):
    blocked_urls = [
        " HTTP://me:pw@WWW.Bad.Example.:80/a b",
        "bad.example?q",
        "//a_b.bad.example#top",
    ]
    blocked_urls += ["http://" + "a." * 5000 + "bad.example" + "/b" * 5000]
    allowed_urls = [
        None,
        "",
        "://",
        "http://bad.example@ok.example/bad.example",
        "http://[::1]/",
        "",
    ]
    rows = [
        (n, url, at(1), "mine") for n, url in enumerate(allowed_urls + blocked_urls)
    ]
    rows.append((None, blocked_urls[0], None, "mine"))
    captures_df = table(spark, f"{CAPTURES_SCHEMA}, blocked string", rows)
    entries_df = table(
        spark, ENTRIES_SCHEMA, [("a", "bad.example", "block", at(1), None)]
    ).drop("expires_at")
    actual = collect_sorted_tuples(
        drop_blocked(captures_df, entries_df), "id", "blocked"
    )
    assert actual == [(n, "mine") for n in [None, *range(len(allowed_urls))]]


def test_handles_empty_lists_and_empty_captures(spark):
    captures_df = table(spark, CAPTURES_SCHEMA, [(1, "a.example", at(0))])
    entries_df = table(spark, ENTRIES_SCHEMA, [])
    assert collect_sorted_tuples(
        flag_blocked_captures(captures_df, entries_df), "id", "blocked"
    ) == [(1, False)]
    assert flag_blocked_captures(captures_df.limit(0), entries_df).collect() == []
