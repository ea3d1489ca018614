"""Tests for URL rule matching and propagation across aliases. All URLs are synthetic."""

from pyspark.sql import functions as F

from seismolake.llm import queries
from seismolake.llm.urls import apply_url_rules
from tests.llm.corpus import collect_sorted_rows, query_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
RULES_SCHEMA = "host string, path string, verdict string"


def make_canonical_link_html(target: str) -> str:
    return f'<head><LINK href="{target}" rel=canonical></head>'


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://Example.COM/en/a?x#y": (
            "example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        "https://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://example.com?to=http://a.net/es/": ("example.com", "", None, "allow"),
        "https://É.net/es/x": ("É.net", "/es/x", "net/es/", "block"),
        "https://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "https://tie.org/": ("tie.org", "/", "tie.org/", "allow"),
        "a.net/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    extra_rules = [
        ("tie.org", "/", "block"),
        ("TIE.org", "/", "allow"),
        (None, "/", "block"),
    ]
    rules_df = spark.createDataFrame(extra_rules, RULES_SCHEMA).union(
        spark.sql(queries.URL_RULES)
    )
    pages_df = spark.createDataFrame(
        [(i, url, None) for i, url in enumerate(expected)] * 2, PAGES_SCHEMA
    )
    result_df = apply_url_rules(
        pages_df.withColumns(dict.fromkeys(["host", "rule"], F.lit(1))), rules_df
    )
    expected_rows = [
        (i, *row, None) for i, row in enumerate(expected.values()) for _ in range(2)
    ]
    assert collect_sorted_rows(result_df) == expected_rows


def test_block_propagates_to_all_aliases_unless_one_is_allowed(spark, many_tasks):
    meta_refresh = (
        "<meta content='0; URL=//bad.test/?a=1&amp;b=2' http-equiv='Refresh'>"
    )
    cases = [
        (
            "http://a.test/1",
            "x" * 500_000 + make_canonical_link_html("https://BAD.test/x#top"),
            "block",
        ),
        (
            "http://a.test/deep/er/2",
            make_canonical_link_html(".././../1?utm_source=feed"),
            "block",
        ),
        ("http://a.test/3", meta_refresh, "block"),
        ("http://bad.test/4", make_canonical_link_html("http://a.test/5"), "block"),
        ("http://a.test/5", "", "block"),
        ("http://hop.test/0", None, "block"),
        (
            "http://a.test/6",
            f"<!-- {make_canonical_link_html('http://bad.test/x')} -->",
            "allow",
        ),
        (
            "http://a.test/7",
            '<link rel="stylesheet" href="http://bad.test/x">',
            "allow",
        ),
        (
            "http://a.test/8",
            make_canonical_link_html("mailto:nobody@bad.test"),
            "allow",
        ),
        (None, make_canonical_link_html("http://bad.test/x"), "allow"),
        ("http://good.test/", make_canonical_link_html("http://bad.test/y"), "allow"),
        ("http://a.test/9", make_canonical_link_html("http://bad.test/y"), "allow"),
        ("http://bad.test/y", None, "block"),
        *(
            (f"http://fan.test/{n}", make_canonical_link_html("/"), "block")
            for n in range(100)
        ),
    ]
    hops = [f"http://hop.test/{n * 17 % 41}" for n in range(41)] + [
        "http://bad.test/end"
    ]
    redirects = [
        *zip(hops, hops[1:]),
        ("http://fan.test", "//bad.test/z"),
        (None, None),
    ]
    result_df = apply_url_rules(
        spark.createDataFrame(
            [(i, url, html) for i, (url, html, _) in enumerate(cases)], PAGES_SCHEMA
        ),
        spark.createDataFrame(
            [("bad.test", "/", "block"), ("good.test", "/", "allow")], RULES_SCHEMA
        ),
        spark.createDataFrame(redirects, "url string, target string"),
    )
    result_rows = collect_sorted_rows(result_df["page_id", "verdict", "blocked_alias"])
    assert [row[1] for row in result_rows] == [verdict for _, _, verdict in cases]
    assert [row[2] for row in result_rows[:4]] == [
        "bad.test/x",
        "bad.test/x",
        "bad.test/?a=1&b=2",
        None,
    ]


def test_handles_empty_rules_and_pages(spark):
    pages_df = spark.createDataFrame([(1, "http://a.test/", "")], PAGES_SCHEMA)
    rules_df = spark.createDataFrame([], RULES_SCHEMA)
    assert apply_url_rules(pages_df, rules_df).first().verdict == "allow"
    assert apply_url_rules(pages_df.limit(0), rules_df).isEmpty()


def test_query_selects_same_rules_as_reference_sql(spark, data_dir):
    result_df = queries.url_verdicts(spark, data_dir).select(
        "page_id", "host", "path", "rule"
    )
    assert collect_sorted_rows(result_df) == query_sorted_rows(
        queries.URL_RULE_MATCHES_SQL, data_dir
    )
