import random
from datetime import UTC, datetime, timedelta
from urllib.parse import urlsplit

from tests.support.compare import assert_rows_equal, create_df
from waymark.llm.url_filter import ACTIONS, apply_url_rules, build_validity_intervals

ENTRIES_SCHEMA = "pattern string, action string, category string, listed_at timestamp, expires_at timestamp"
CAPTURES_SCHEMA = "url string, fetched_at timestamp"


def at(minutes: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def reference_filter_decision(url, fetched_at, entries):
    parsed_url, latest_by_pattern = urlsplit(url), {}
    for entry in sorted(
        entries, key=lambda e: (e[3], ACTIONS.index(e[1]), e[4] or at(10**6), e[2])
    ):
        if entry[3] <= fetched_at:
            latest_by_pattern[entry[0]] = entry
    matching_rules = []
    for pattern, action, category, _, expires_at in latest_by_pattern.values():
        domain, *path = pattern.split("/")
        matches = (
            f".{parsed_url.hostname}".endswith(f".{domain}")
            and parsed_url.path.split("/")[1 : len(path) + 1] == path
        )
        if (
            matches
            and action != "remove"
            and not (expires_at and expires_at <= fetched_at)
        ):
            matching_rules.append(
                (domain.count("."), len(path), action == "block", category)
            )
    return max(matching_rules)[2:] if matching_rules else (False, None)


def test_matches_point_in_time_rule_replay(spark):
    rng = random.Random(8)
    hosts = ["a.example", "w.a.example", "x.w.a.example", "ba.example"]
    paths = ["", "/p", "/p/q", "/pq"]
    entries = []
    for i in range(120):
        pattern = (
            "a.example" if i % 3 == 0 else rng.choice(hosts) + rng.choice(paths[:3])
        )
        listed_minute = 10 * rng.randrange(-40, 40)
        expires_at = rng.choice(
            [None, at(listed_minute), at(listed_minute + 10 * rng.randrange(20))]
        )
        entries.append(
            (pattern, rng.choice(ACTIONS), f"entry {i}", at(listed_minute), expires_at)
        )
    urls = [f"https://{host}{path}?from=/p" for host in hosts for path in paths]
    fetch_times = [
        at(10 * rng.randrange(-45, 80) - rng.choice([0, 1e-7])) for _ in range(600)
    ]
    captures = [(rng.choice(urls), fetched_at) for fetched_at in fetch_times]
    result = apply_url_rules(
        create_df(spark, captures, CAPTURES_SCHEMA),
        create_df(spark, entries, ENTRIES_SCHEMA),
    )
    expected = [
        (*capture, *reference_filter_decision(*capture, entries))
        for capture in captures
    ]
    assert_rows_equal(
        result.select("url", "fetched_at", "blocked", "rule.category"), expected
    )


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("HTTP://A.example./", "block", None, at(0), None),
        ("a.example", "remove", None, at(500), None),
    ]
    entries += [("a.example", "allow", "late", at(900), None)] * 2
    entries += [
        (None, "block", None, at(0), None),
        ("b", None, None, at(0), None),
        ("c", "block", "", None, None),
    ]
    expected = [
        ("a.example", "block", None, at(0), at(500)),
        ("a.example", "allow", "late", at(900), None),
    ]
    assert_rows_equal(
        build_validity_intervals(create_df(spark, entries, ENTRIES_SCHEMA)), expected
    )


def test_edge_case_captures_and_column_name_collisions(spark):
    expected_blocked = {
        " HTTPS://me:x@WWW.Bad.example.:8080//a#b": True,
        "bad.example": True,
        "http://" + "x." * 50_000 + "bad.example" + "/y" * 50_000: True,
        "http://bad.example@good.example/bad.example": False,
        "http://[::1]/": False,
        "": False,
        None: False,
    }
    rows = [(url, at(1), "own") for url in [*expected_blocked, "bad.example"]] + [
        ("bad.example", None, "own")
    ]
    captures = create_df(spark, rows, f"{CAPTURES_SCHEMA}, fetch string")
    result = apply_url_rules(
        captures,
        create_df(spark, [("bad.example", "block", None, at(0), None)], ENTRIES_SCHEMA),
    )
    assert_rows_equal(
        result.drop("rule"),
        [(*row, expected_blocked[row[0]] and row[1] is not None) for row in rows],
    )


def test_empty_tables(spark):
    captures = create_df(spark, [("http://a.example", at(1))], CAPTURES_SCHEMA)
    entries = create_df(spark, [], ENTRIES_SCHEMA)
    assert_rows_equal(
        apply_url_rules(captures, entries), [("http://a.example", at(1), False, None)]
    )
    assert apply_url_rules(captures.limit(0), entries).isEmpty()
