"""Tests for URL rule matching and block propagation to aliases. All pages are synthetic."""

import re

import duckdb

from tests.llm.support import sort_rows, collect_sorted_tuples, with_clashing_columns
from vanecast.llm import plans, plans_sql
from vanecast.llm.urls import classify_urls


def make_pages_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def canonical_link_tag(target: str) -> str:
    return f'<link rel="canonical" href="{target}">'


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "HTTP://Shop.Example.NET/en/a?b#c",
            "shop.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net?to=/en/", "example.net", "", None, "allow"),
        ("http://badexample.com/de/", "badexample.com", "/de/", None, "allow"),
        (
            "http://a.b.example.com/de/x://y",
            "a.b.example.com",
            "/de/x://y",
            "example.com/de/",
            "block",
        ),
        ("http://É.org/fr/", "É.org", "/fr/", "org/fr/", "allow"),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    classified_df = classify_urls(
        make_pages_df(spark, [(None, case[0], None) for case in cases * 2]),
        plans.make_url_rules_df(spark),
    )
    assert collect_sorted_tuples(
        classified_df, "host", "path", "rule", "verdict"
    ) == sort_rows(case[1:] for case in cases * 2)


def test_handles_rule_ties_and_null_fields(spark):
    rows = [
        *[
            ("block", "a.test", "/"),
            ("allow", "a.test", "/"),
            ("allow", "test", "/xy"),
            ("block", "B.test", "/"),
        ],
        *[
            ("block", "c.test", None),
            (None, "d.test", "/"),
            ("block", None, "/"),
            ("block", "", ""),
        ],
    ]
    rules_df = spark.createDataFrame(rows, "verdict string, host string, path string")
    expected = {
        "x://a.test/": "allow",
        "x://b.test/xy": "block",
        "x://c.test": "block",
        "x://d.test/": "allow",
    }
    pages_df = make_pages_df(
        spark, [(page_id, url, "") for page_id, url in enumerate(expected)]
    )
    assert collect_sorted_tuples(
        classify_urls(pages_df, rules_df), "page_id", "verdict"
    ) == list(enumerate(expected.values()))


def test_blocks_propagate_to_aliases_except_explicit_allows_without_python_udfs(
    spark, all_plans_of
):
    spam_url = "https://spam.net/x"
    blocked = [
        (
            "http://a.test/",
            "<p>long</p>" * 50_000 + canonical_link_tag(spam_url + "#top"),
        ),
        ("http://b.test/", "<META content='0; URL=//A.test/' HTTP-EQUIV=refresh>"),
        ("http://a.test/deep/er/page", canonical_link_tag("../.././")),
        ("http://c.test/p", "<link href=?q=1&amp;r=2 rel=canonical>"),
        ("http://c.test/other", canonical_link_tag("/p?q=1&r=2")),
        ("http://d.test/", canonical_link_tag("http://example.net/en/")),
    ]
    allowed = [
        ("http://example.net/en/", canonical_link_tag(spam_url)),
        (
            "http://e.test/",
            f"<!-- {canonical_link_tag(spam_url)} --><script>'{canonical_link_tag(spam_url)}'</script>",
        ),
        ("http://e.test/", f"<link rel=icon href={spam_url}>"),
        (
            "http://f.test/",
            canonical_link_tag("http://e.test/")
            + canonical_link_tag("mailto:x")
            + canonical_link_tag(""),
        ),
        (None, canonical_link_tag(spam_url)),
    ]
    hops = [
        "http://c.test/p?q=1&r=2",
        *(f"http://short.test/{hop}" for hop in range(9)),
        spam_url,
    ]
    redirects_df = spark.createDataFrame(
        [*zip(hops, hops[1:]), (None, spam_url), (spam_url, spam_url)],
        "url string, target string",
    )
    pages_df = make_pages_df(
        spark, [(page_id, *page) for page_id, page in enumerate(blocked + allowed)]
    )

    classified_df = classify_urls(
        pages_df, plans.make_url_rules_df(spark), redirects_df
    )
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop", all_plans_of(classified_df)
    )
    verdicts = [
        row[1:]
        for row in collect_sorted_tuples(
            classified_df, "page_id", "verdict", "blocked_alias"
        )
    ]
    assert verdicts == [("block", "spam.net/x")] * len(blocked) + [
        ("allow", None)
    ] * len(allowed)


def test_handles_empty_pages_and_empty_rules(spark):
    rules_df = plans.make_url_rules_df(spark)
    assert classify_urls(make_pages_df(spark, []), rules_df).isEmpty()
    assert collect_sorted_tuples(
        classify_urls(
            make_pages_df(spark, [(1, "http://a.net/", "")]), rules_df.limit(0)
        ),
        "verdict",
    ) == [("allow",)]


def test_plan_matches_reference_sql(spark, sample_tables):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_tables}/pages.parquet").create_view("pages")
        expected = connection.sql(plans_sql.URL_VERDICTS_WITHOUT_ALIASES).fetchall()
    assert expected and collect_sorted_tuples(
        plans.url_verdicts(spark, sample_tables)
    ) == sorted(expected)
