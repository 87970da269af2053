"""Tests for URL filtering rules. All URLs and rules are synthetic."""

from unittest import mock

from shopstrata.llm import urls
from shopstrata.llm.queries import URL_RULES, url_verdicts
from shopstrata.llm.urls import apply_url_rules
from tests.llm.corpora import assert_matches_reference_sql, table

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"

LONG_HOST = "a." * 20_000 + "example.com"
LONG_PATH = "/de/" + "x/" * 50_000

CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.net/en/", "", "", None, "allow"),
    (
        "http://A.Example.NET/en/1?x=/de/#y",
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://example.net?to=http://a.net/", "example.net", "", None, "allow"),
    ("http://example.com/de", "example.com", "/de", None, "allow"),
    ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
    ("://É.org/fr/\n", "É.org", "/fr/\n", "org/fr/", "allow"),
    (
        f"http://{LONG_HOST}{LONG_PATH}",
        LONG_HOST,
        LONG_PATH,
        "example.com/de/",
        "block",
    ),
]


def test_handles_edge_case_urls_with_duplicate_rows_and_conflicting_columns(spark):
    pages_df = table(
        spark, [(None, case[0]) for case in CASES] * 2, PAGES, host="old", decision=1
    )
    result_df = apply_url_rules(pages_df, table(spark, URL_RULES, RULES)).filter(
        "decision = 1"
    )
    actual = result_df.select("url", "host", "path", "rule", "verdict").collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(CASES * 2, key=repr)


def test_resolves_prefix_collisions_and_prefers_block_on_ties(spark, as_if_huge):
    rules = [(f"s{i}.test", None, "allow") for i in range(0, 1000, 2)]
    rules += [("S0.test", "", "block"), (None, "/", "block"), ("s1.test", "/", None)]
    pages = [(i, f"http://www.s{i}.test/") for i in [*range(1000), *[0] * 500]]
    with mock.patch.object(urls, "BROADCAST_RULES", 0):
        result_df = apply_url_rules(
            table(spark, pages, PAGES),
            table(spark, rules, RULES),
            "unlisted",
            prefix_bytes=1,
        )
    assert sorted(result_df.select("page_id", "verdict").collect()) == [
        (0, "block")
    ] * 501 + [(i, "unlisted" if i % 2 else "allow") for i in range(1, 1000)]


def test_empty_tables(spark):
    pages_df = table(spark, [(1, "http://a.net/")], PAGES)
    assert apply_url_rules(pages_df, table(spark, [], RULES)).first().verdict == "allow"
    assert (
        apply_url_rules(table(spark, [], PAGES), table(spark, URL_RULES, RULES)).count()
        == 0
    )


def test_url_verdicts_match_reference_sql(spark, medium_shop):
    assert_matches_reference_sql(spark, url_verdicts, medium_shop)
