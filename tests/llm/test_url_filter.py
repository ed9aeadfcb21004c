"""Tests for URL rule matching and block propagation to aliases. All URLs and pages are synthetic."""

from urllib.parse import urljoin

import pytest
from pyspark.sql.functions import col

from foldwise.llm.tables import TABLES
from foldwise.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rules_df
from foldwise.llm.urls import resolve_url
from foldwise.sources.tables import create_literal_df
from tests.llm.support import (
    assert_no_python_or_cartesian_nodes,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

LONG_HOSTNAME = "a." * 20_000 + "bad.test"
RULES = [
    (BLOCK, "bad.test", "/"),
    (ALLOW, "bad.test", "/open/"),
    (ALLOW, "Good.Bad.test", "/"),
    (BLOCK, "tie.test", "/a"),
    (ALLOW, "tie.test", "/a"),
    (BLOCK, "whole.test", None),
    (BLOCK, None, "/"),
]


def create_pages_df(spark, pages):
    return create_literal_df(
        spark, [(i, *page) for i, page in enumerate(pages)], TABLES["pages"]
    )


def make_canonical_link_html(url):
    return f'<head><LINK href="{url}" rel="canonical"></head>'


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Bad.test/X?q=/open/#f": ("www.bad.test", "/X", "bad.test/", BLOCK),
        "http://bad.test/open/1": ("bad.test", "/open/1", "bad.test/open/", ALLOW),
        "http://bad.test/Open/": ("bad.test", "/Open/", "bad.test/", BLOCK),
        "x://a.good.bad.test/y://z": (
            "a.good.bad.test",
            "/y://z",
            "good.bad.test/",
            ALLOW,
        ),
        "http://notbad.test/": ("notbad.test", "/", None, ALLOW),
        "http://bad.test.É.org/": ("bad.test.É.org", "/", None, ALLOW),
        "http://tie.test/ab": ("tie.test", "/ab", "tie.test/a", ALLOW),
        "http://whole.test?x=/y": ("whole.test", "", "whole.test", BLOCK),
        f"http://{LONG_HOSTNAME}/": (LONG_HOSTNAME, "/", "bad.test/", BLOCK),
        "file:///bad.test/": ("", "/bad.test/", None, ALLOW),
        "bad.test/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages = create_pages_df(spark, [(url, None) for url in expected])
    classified_df = classify_urls(pages, create_rules_df(spark, RULES))
    assert [row[1:5] for row in collect_sorted_rows(classified_df)] == [
        *expected.values()
    ]
    assert_no_python_or_cartesian_nodes(classified_df)


def test_host_with_many_rules_matches_brute_force_prefix_search(spark):
    def get_action(number):
        return BLOCK if number % 3 else ALLOW

    def find_longest_prefix(number):
        prefixes = (int(str(number)[:length]) for length in range(1, 8))
        return max(
            (prefix for prefix in prefixes if prefix % 2 and prefix < 200_000),
            default=None,
        )

    rules = spark.range(1, 200_000, 2).selectExpr(
        f"if(id % 3 > 0, '{BLOCK}', '{ALLOW}') AS action",
        "'big.test' AS host",
        "'/' || id AS path",
    )
    page_ids = range(2, 10**6, 47)
    pages = spark.range(page_ids.start, page_ids.stop, page_ids.step).selectExpr(
        "id AS page_id", "'http://www.big.test/' || id AS url"
    )
    expected = [
        (
            (page_id, f"big.test/{prefix}", get_action(prefix))
            if prefix
            else (page_id, None, ALLOW)
        )
        for page_id, prefix in zip(page_ids, map(find_longest_prefix, page_ids))
    ]
    assert (
        collect_sorted_rows(classify_urls(pages, rules), "page_id", "rule", "verdict")
        == expected
    )


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    meta_refresh = (
        "<meta content='0; URL=../hop/0?a=1&amp;utm_id=2' http-equiv=refresh>"
    )
    pages = {
        (
            "http://mirror.test/1",
            make_canonical_link_html("//bad.test/never-crawled"),
        ): BLOCK,
        ("http://mirror.test/dir/2", meta_refresh): BLOCK,
        ("https://mirror.test:443/dir/2/?utm_source=x#top", None): BLOCK,
        ("http://bad.test/open/3", make_canonical_link_html("/end")): ALLOW,
        (
            "http://mirror.test/4",
            make_canonical_link_html("http://bad.test/open/3"),
        ): BLOCK,
        ("http://bad.test/5", make_canonical_link_html("http://mirror.test/5")): BLOCK,
        ("http://mirror.test/5", "x" * 300_000): BLOCK,
        ("http://mirror.test/dir/2?page=2", make_canonical_link_html("")): ALLOW,
        (
            "http://mirror.test/6",
            f"<!-- {make_canonical_link_html('http://bad.test/')} -->",
        ): ALLOW,
        (
            "http://mirror.test/7",
            '<link rel="next" href="http://bad.test/canonical">',
        ): ALLOW,
        ("http://mirror.test/8", make_canonical_link_html("7")): ALLOW,
        (None, make_canonical_link_html("http://bad.test/")): ALLOW,
    }
    hops = [f"http://mirror.test/hop/{(hop * 7) % 20}?a=1" for hop in range(20)]
    redirect_rows = [
        *zip(hops, [*hops[1:], "http://bad.test/end"]),
        (hops[5], hops[0]),
        (None, hops[0]),
    ]
    redirects = create_literal_df(spark, redirect_rows, "url STRING, target STRING")
    classified_df = classify_urls(
        create_pages_df(spark, pages), create_rules_df(spark, RULES), redirects
    )
    rows = collect_sorted_rows(classified_df, "page_id", "verdict", "blocked_alias")
    assert [verdict for _, verdict, _ in rows] == [*pages.values()]
    expected_aliases = ["bad.test/never-crawled", "bad.test/end", "bad.test/end", None]
    assert [alias for *_, alias in rows[:4]] == expected_aliases


def test_resolve_url_matches_urljoin(spark):
    links = "g ./g g/ /g //h/g ?y g?y#s .. ../../../g g/./h/.. ftp://x/y".split()
    cases = [
        (link, base) for link in links for base in ("http://a/b/c/d?q", "https://a")
    ]
    links_df = create_literal_df(spark, cases, "link STRING, base STRING")
    resolved = links_df.select(resolve_url(col("link"), col("base"))).collect()
    assert resolved == [(urljoin(base, link),) for link, base in cases]


def test_handles_duplicates_conflicting_columns_and_empty_inputs(spark):
    pages = create_literal_df(
        spark, [(None, "http://bad.test/")] * 2, "page_id BIGINT, url STRING"
    )
    classified_df = classify_urls(
        add_conflicting_columns(pages, "host", "path", "rule"),
        create_rules_df(spark, []),
    )
    assert (
        collect_sorted_rows(classified_df)
        == [(None, "bad.test", "/", None, ALLOW, None)] * 2
    )
    assert classify_urls(
        create_pages_df(spark, []), create_rules_df(spark, RULES)
    ).isEmpty()


def test_rejects_invalid_rule_action(spark):
    pages = create_pages_df(spark, [("http://bad.test/", None)])
    with pytest.raises(ValueError, match="allow or block, not 'deny'"):
        classify_urls(pages, create_rules_df(spark, [("deny", "bad.test", "/")]))
