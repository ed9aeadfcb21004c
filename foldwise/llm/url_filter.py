"""Alias-aware URL allowlist and blocklist filtering, using only DataFrame operations.

Rules are matched first. URLs are then grouped into connected components by redirects and canonical
links, and a block propagates to every URL in its component that has no matching rule. This stops
a page from bypassing a blocklist through an alias, while an explicit allow takes precedence.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    inline,
    least,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from foldwise.functions.columns import evaluate_once, constant_array, let, named_struct
from foldwise.llm.components import connected_components, with_component
from foldwise.llm.grouping import aggregate_by_key
from foldwise.llm.text import ascii_lower, null_to_empty
from foldwise.llm.urls import normalize_url, extract_host, extract_path, resolve_url
from foldwise.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# Captures link and meta tags. Comments and scripts are matched only to skip them.
_HEAD_TAG = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+))"
)
_IS_CANONICAL = r"""(?is)^link.*\srel\s*=\s*(?:["'][\w\s]*)?\bcanonical\b"""
_IS_REFRESH = r"""(?is)^meta.*\shttp-equiv\s*=\s*["']?refresh\b"""
_HREF = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s]*)"""
_REFRESH_TARGET = r"""(?i)\burl\s*=\s*["']?([^"'\s]*)"""


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a small collection of ``(action, host, path)`` tuples."""
    records = [dict(zip(("action", "host", "path"), rule)) for rule in rules]
    rules_array = constant_array(
        records, "STRUCT<action: STRING, host: STRING, path: STRING>"
    )
    return spark.range(1, numPartitions=1).select(inline(rules_array))


def extract_url_aliases(html: Column | str, url: Column) -> Column:
    """Extract a page's canonical link and meta refresh targets, resolved against ``url``."""

    def extract_target(tag: Column) -> Column:
        canonical = when(tag.rlike(_IS_CANONICAL), regexp_extract(tag, _HREF, 1))
        return canonical.when(
            tag.rlike(_IS_REFRESH), regexp_extract(tag, _REFRESH_TARGET, 1)
        )

    tags = regexp_extract_all(null_to_empty(html), lit(_HEAD_TAG), 1)
    return transform(
        F.filter(transform(tags, extract_target), lambda link: link != ""),
        lambda link: resolve_url(replace(link, lit("&amp;"), lit("&")), url),
    )


class _RuleIndex:
    """An index over a rule table of any size, keyed by ``scope`` (host suffix and path prefix).

    A host may have millions of rules, so they are never collected. Only the distinct path lengths
    are collected per host, and each URL is joined to the rules on its prefixes of those lengths.
    """

    def __init__(self, rules: DataFrame):
        action = null_to_empty("action")
        host = ascii_lower(col("host"))
        path = null_to_empty("path")
        invalid_action_expr = F.max(when(~action.isin(ALLOW, BLOCK), action))
        invalid_action, max_labels = rules.agg(
            invalid_action_expr, F.max(size(_host_labels(host)))
        ).first()
        if invalid_action is not None:
            raise ValueError(f"a rule must allow or block, not {invalid_action!r}")
        self._most_labels = max_labels or 1
        name = concat(host, path)
        rule = named_struct(length=length(name), allows=action == ALLOW, name=name)
        scope = named_struct(suffix=host, prefix=path)
        scoped_rules_df = rules.filter(host != "").select(
            scope.alias("scope"), rule.alias("rule")
        )
        self._by_scope = aggregate_by_key(scoped_rules_df, "scope", rule=F.max("rule"))
        self._lengths = scoped_rules_df.selectExpr(
            "scope.suffix", "length(scope.prefix) AS length"
        )

    def _suffixes(self, labels: Column) -> Column:
        counts = sequence(lit(1), least(size(labels), lit(self._most_labels)))
        return transform(
            counts, lambda count: array_join(F.slice(labels, -count, count), ".")
        )

    def longest_fitting(self, urls_df: DataFrame) -> DataFrame:
        """Return the longest matching ``rule`` per distinct ``url``, omitting unmatched URLs."""
        url_hosts_df = urls_df.select("url", "url.host")
        suffix = explode(let(_host_labels(col("host")), self._suffixes))
        suffixes_df = (
            url_hosts_df.select("host").distinct().withColumn("suffix", suffix)
        )
        prefix_lengths_df = suffixes_df.join(self._lengths.distinct(), "suffix")
        host_probes_df = aggregate_by_key(
            prefix_lengths_df, "host", probes=collect_list(struct("suffix", "length"))
        )
        probes_df = url_hosts_df.join(host_probes_df, "host").select(
            "url", inline("probes")
        )
        scope = named_struct(suffix=col("suffix"), prefix=left("url.path", "length"))
        matches_df = probes_df.select("url", scope.alias("scope")).join(
            self._by_scope, "scope"
        )
        return matches_df.groupBy("url").agg(F.max("rule").alias("rule"))


def _host_labels(host: Column) -> Column:
    return split(host, r"\.")


def _url_struct(url_col: str) -> Column:
    return named_struct(
        host=extract_host(url_col),
        path=extract_path(url_col),
        address=normalize_url(url_col),
    ).alias(url_col)


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, blocked_alias`` for every row of ``pages``.

    ``rules`` has columns ``action, host, path``. A rule matches its host and all subdomains by path
    prefix. The longest match wins, with ties going to allow. If no rule matches, ``rule`` is null
    and the page is allowed, unless a rule blocks a URL in the same connected component. That URL is
    reported in ``blocked_alias`` and need not be in ``pages``. Components are built from the tags
    in the optional ``html`` column and from the ``url, target`` rows of ``redirects``.

    A URL that is null or lacks ``://`` has an empty host and path, has no alias, and is allowed. A
    rule without a host matches nothing, and one without a path matches every path. Duplicate rows
    get the same verdict, and other columns are ignored.
    """
    rule_index = _RuleIndex(rules)
    html = col("html") if "html" in pages.columns else lit("")
    aliases = evaluate_once(extract_url_aliases(html, col("url"))).alias("aliases")
    parsed_df = materialize(pages.select("page_id", aliases, _url_struct("url")))
    aliases_df = parsed_df.select("url", explode("aliases").alias("target"))
    edges_df = aliases_df.select("url", _url_struct("target"))
    if redirects is not None:
        edges_df = edges_df.union(
            redirects.select(_url_struct("url"), _url_struct("target"))
        )
    edges_df = materialize(edges_df)
    components_df = connected_components(
        edges_df.selectExpr("url.address", "target.address AS target")
    )

    vertices_df = edges_df.select(explode(array("url", "target")).alias("url"))
    matches_df = materialize(
        rule_index.longest_fitting(vertices_df.union(parsed_df.select("url")))
    )
    blocked_df = matches_df.filter(~col("rule.allows")).select("url.address").distinct()
    blocked_df = with_component(blocked_df, "address", components_df)
    blocked_components_df = aggregate_by_key(
        blocked_df, "component", alias=F.min("address")
    )

    page_rules_df = parsed_df.join(matches_df, "url", "left").select(
        "page_id", "url.*", "rule"
    )
    page_components_df = with_component(page_rules_df, "address", components_df)
    is_allowed = coalesce("rule.allows", col("alias").isNull())
    return page_components_df.join(blocked_components_df, "component", "left").select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        when(is_allowed, ALLOW).otherwise(BLOCK).alias("verdict"),
        when(page_components_df["rule"].isNull(), col("alias")).alias("blocked_alias"),
    )
