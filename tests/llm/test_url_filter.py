"""Test URL rules on hand-written cases and the index against a linear scan. All URLs are made up."""

import random
import re

import pytest

from chalkline.llm import queries
from chalkline.llm.__main__ import main
from chalkline.llm.url_filter import (
    ALLOW,
    BLOCK,
    RuleIndex,
    filter_urls,
    pattern_rule,
    site_rule,
)
from tests.llm.corpus import lower_ascii, stored, with_conflicting_columns
from tests.support import create_df, sort_rows, get_physical_plan, collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string"
POLICY = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def test_parses_urls_and_returns_expected_verdicts(spark):
    long_path = "/de/" + "a/" * 50_000
    cases = [
        (None, "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        ("example.org/es/", "", "", None, ALLOW),
        ("http://example.org", "example.org", "", None, ALLOW),
        ("http://example.org?/es/", "example.org", "", None, ALLOW),
        (
            "HTTP://É.Example.ORG/es/a?b#c",
            "É.example.org",
            "/es/a",
            "example.org/es/",
            BLOCK,
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", ALLOW),
        (
            "http://example.org/en/123#x",
            "example.org",
            "/en/123",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, ALLOW),
        ("http://a.net/b.org/?http://c.com/de/", "a.net", "/b.org/", None, ALLOW),
        ("://\n.com/de/\n", "\n.com", "/de/\n", "com/de/", BLOCK),
        (f"http://com{long_path}", "com", long_path, "com/de/", BLOCK),
        ("http://casino.org/", "casino.org", "/", "org/", ALLOW),
        ("http://m.casino-x.net/", "m.casino-x.net", "/", None, BLOCK),
        ("http://m.casino-x.net/Help/1", "m.casino-x.net", "/Help/1", None, ALLOW),
        ("http://casinos.net/casino", "casinos.net", "/casino", None, ALLOW),
    ] * 2
    rules = [
        *queries.SITE_POLICY,
        pattern_rule(BLOCK, "||casino^"),
        pattern_rule(ALLOW, "/help/"),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, [(None, case[0]) for case in cases], PAGES_SCHEMA)
    )
    result_df = filter_urls(pages_df, rules).select(
        "url", "host", "path", "rule", "verdict"
    )
    assert collect_sorted_rows(result_df) == sort_rows(cases)


def test_handles_empty_pages_or_rules(spark):
    assert (
        filter_urls(create_df(spark, [], PAGES_SCHEMA), queries.SITE_POLICY).collect()
        == []
    )
    result_df = filter_urls(
        create_df(spark, [(1, "http://a.org/")], PAGES_SCHEMA), [], default=BLOCK
    )
    assert collect_sorted_rows(result_df.select("verdict")) == [(BLOCK,)]


@pytest.mark.parametrize(
    ("pattern", "target", "fits"),
    [
        ("/ad/*/img^", b"a.net/ad/1/2/IMG?x", True),
        ("/ad/*/img^", b"a.net/ad/1/imgs/img", True),
        ("/ad/*/img^", b"a.net/ad/1/imgs", False),
        ("||b.*.net", b"b.c.net.b.org/", True),
        ("||b.net", b"ab.net/b.net", False),
        ("a*a*a*a*a*a*b", b"a" * 5000, False),
    ],
    ids=range(6),
)
def test_pattern_syntax(pattern, target, fits):
    assert bool(RuleIndex([pattern_rule(BLOCK, pattern)], {}).winner(target)) == fits


def test_index_candidates_include_all_matching_rules():
    rng = random.Random(1)

    def make_random_text(special_chars: str, num_parts: int) -> str:
        return "".join(rng.choices(["ab", "c", "D1", *special_chars], k=num_parts))

    patterns = [
        rng.choice(["", "||"]) + make_random_text("./-*^", 4) for _ in range(300)
    ]
    rules = [pattern_rule(BLOCK, pattern) for pattern in patterns]
    rules += [
        site_rule(ALLOW, make_random_text(".", 2), rng.choice(["", "/", "/c"]))
        for _ in range(50)
    ]
    index = RuleIndex(rules, {b"ab": 5})
    for _ in range(500):
        target = make_random_text("./-?", 9).encode()
        matching_rules = {rule for rule in rules if rule.matcher.match(target)}
        assert matching_rules <= set(index.candidates(target))


def test_rules_are_indexed_by_rarest_token():
    rules = [site_rule(BLOCK, f"site{i}.example.com") for i in range(1000)]
    index = RuleIndex(rules, {b"example": 90, b"com": 99, b"site7": 3})
    assert index.candidates(b"site7.example.com/") == [rules[7]]
    assert index.candidates(b"other.example.com/") == []


def test_query_matches_reference_policy_evaluation(spark, data_dir):
    result_df = queries.url_verdicts(spark, data_dir)
    assert "Exchange" not in get_physical_plan(
        result_df
    ) and "html" not in get_physical_plan(result_df)
    pages = sort_rows(stored(data_dir, "pages", "page_id", "url"))
    for (page_id, url), row in zip(pages, collect_sorted_rows(result_df), strict=True):
        host, slash, path = re.split("[?#]", (url or "").partition("://")[2])[
            0
        ].partition("/")
        host_labels = lower_ascii(host).split(".")
        url_suffixes = [
            ".".join(host_labels[start:]) + slash + path
            for start in range(len(host_labels))
        ]
        matching_rules = [
            name
            for name in POLICY
            if any(suffix.startswith(name) for suffix in url_suffixes)
        ]
        rule = max(matching_rules, key=len, default=None)
        verdict = POLICY.get(rule, BLOCK if row[5] else ALLOW)
        assert row[:5] == (page_id, lower_ascii(host), slash + path, rule, verdict)


def test_cli_saves_result_as_parquet(spark, data_dir, tmp_path):
    main(["url_verdicts", "--data-dir", data_dir, "--save", f"{tmp_path}/verdicts"])
    saved_df = spark.read.parquet(f"{tmp_path}/verdicts").select("page_id")
    assert collect_sorted_rows(saved_df) == sort_rows(
        stored(data_dir, "pages", "page_id")
    )
