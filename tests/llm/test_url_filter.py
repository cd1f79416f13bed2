"""Tests for URL rules and the character-level models that classify unmatched URLs."""

import pytest

from tests.llm import brute_force
from tests.llm.corpus import generate_text
from tests.support import create_df, collect_records, collect_sorted_tuples
from wiresift.llm.url_filter import filter_urls

pytestmark = pytest.mark.usefixtures("no_python_workers")

RULE_SCHEMA = "host string, path string, verdict string"


def run_url_filter(spark, urls, rules):
    pages_df = create_df(spark, "page_id long, url string", list(enumerate(urls)))
    return filter_urls(pages_df, create_df(spark, RULE_SCHEMA, rules))


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        ("net", "/", "block"),
        ("example.net", "/en/", "allow"),
        ("a.example.net", "/", "block"),
        ("org", "", "allow"),
        ("org", "", "block"),
    ]
    urls = [
        *[
            None,
            "",
            "example.net/en/",
            "://",
            "http://example.net",
            "http://net/",
            "x://org?a/b",
        ],
        *[
            "HTTP://WWW.Example.NET/en/x?y#z",
            "http://example.net/EN/",
            "http://badexample.net/en/",
        ],
        *[
            "http://a.example.net/en/",
            "http://a.example.net/de/",
            "http://example.net:80/en/",
        ],
        "http://É.net/\n?u=http://example.org/",
        "http://" + "a." * 50_000 + "net/" + "p" * 99_999,
    ]
    rows = collect_records(
        run_url_filter(
            spark, urls * 2, [*rules, (None, "/", "block"), ("net", "/en", None)]
        )
    )
    assert len(rows) == 2 * len(urls)
    for row in rows:
        *expected, verdict = brute_force.match_url_rule(row["url"], rules)
        assert [row["host"], row["path"], row["rule"]] == expected
        assert row["verdict"] in ([verdict] if verdict else ["allow", "block"])


def test_unmatched_urls_are_classified_by_similarity(spark, nothing_fits_a_broadcast):
    def generate_url(seed, lang, domain):
        return f"https://{generate_text(seed, 1, lang)}.{domain}/{generate_text(-seed, 5, lang).replace(' ', '-')}"

    urls = [generate_url(n, "en", "good.example") for n in range(300)]
    urls += [generate_url(n, "de", "bad.example") for n in range(100)]
    unmatched_urls = {
        generate_url(999 + n, lang, "new.test"): lang
        for n in range(50)
        for lang in ("en", "de")
    }
    rules = [("good.example", "/", "allow"), ("bad.example", "/", "block")]
    rows = collect_records(
        run_url_filter(spark, [*urls, *unmatched_urls], rules).where("rule is null")
    )
    assert {
        row["url"]: "de" if row["verdict"] == "block" else "en" for row in rows
    } == unmatched_urls
    assert all(0 <= row["block_probability"] <= 1 for row in rows)


def test_unmatched_urls_are_allowed_with_only_block_rules(spark):
    result_df = run_url_filter(
        spark, ["http://bad.test/", "http://bad.example/"], [("bad.test", "", "block")]
    )
    assert collect_sorted_tuples(result_df, "page_id", "verdict") == [
        (0, "block"),
        (1, "allow"),
    ]
