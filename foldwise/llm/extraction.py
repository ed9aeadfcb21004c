"""Main text extraction from web pages using per-host consensus.

Scoring a page in isolation is unreliable: a long comment thread or legal notice may outscore a
short article. Because pages on the same host share templates, each page votes for the normalized
path of its highest-scoring container. Spark counts the votes per host, and a second pass over the
pages extracts the text at the consensus paths.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    length,
    lit,
    map_contains_key,
    map_from_entries,
    struct,
)

from foldwise.llm.grouping import aggregate_by_key
from foldwise.llm.kernels.containers import ballots, main_texts
from foldwise.llm.tasks import map_column
from foldwise.llm.text import sanitize_utf8
from foldwise.llm.urls import extract_host
from foldwise.workspace import materialize

MIN_VOTES = 2
MIN_VOTE_SHARE = 0.05


def find_consensus_paths(
    pages_df: DataFrame,
    min_votes: int = MIN_VOTES,
    min_vote_share: float = MIN_VOTE_SHARE,
) -> DataFrame:
    """Return ``host, paths``, mapping each path that meets both thresholds to its vote count.

    Votes are deduplicated by the text of the best container, so duplicate pages and boilerplate
    cannot inflate the counts. ``min_vote_share`` bounds the number of consensus paths per host.
    """
    with_host_df = pages_df.select(extract_host("url").alias("host"), "html").filter(
        "host != ''"
    )
    candidates_df = map_column(
        with_host_df,
        sanitize_utf8("html"),
        ballots,
        "path STRING, digest BINARY",
        ["host"],
    )
    votes_df = (
        candidates_df.dropna()
        .distinct()
        .groupBy("host", "path")
        .agg(count("*").alias("votes"))
    )
    votes_df = materialize(votes_df)
    with_totals_df = votes_df.join(
        aggregate_by_key(votes_df, "host", turnout=F.sum("votes")), "host"
    )
    threshold = greatest(col("turnout") * min_vote_share, lit(min_votes))
    votes_by_path = map_from_entries(collect_list(struct("path", "votes"))).alias(
        "paths"
    )
    return (
        with_totals_df.filter(col("votes") >= threshold)
        .groupBy("host")
        .agg(votes_by_path)
    )


def extract_main_text(
    pages_df: DataFrame, paths_df: DataFrame | None = None
) -> DataFrame:
    """Transform ``page_id, url, html`` into ``page_id, url, text, n_chars, path, by_consensus``.

    The text is the article without menus, headers, footers, sidebars, notices, adverts, forms,
    scripts and reader comments. Character references are decoded, whitespace within a block is
    collapsed to one space, and blocks are separated by a blank line. ``path`` identifies the
    selected container. Containers on one of the host's consensus paths (``by_consensus``) are
    preferred and ranked by score times votes; otherwise the page's highest-scoring container is
    used. Pass ``paths_df`` to reuse the output of :func:`find_consensus_paths` from another crawl.

    A page that is null or has no text yields an empty string and a null path. A page without a host
    is scored in isolation. Duplicate rows get the same result, and other columns are ignored.
    """
    # Materialize the table so Spark knows its size and can decide whether to broadcast it.
    paths_df = (
        materialize(find_consensus_paths(pages_df))
        if paths_df is None
        else paths_df.select("host", "paths")
    )
    with_host_df = pages_df.select(
        "page_id", "url", "html", extract_host("url").alias("host")
    )
    extracted_df = map_column(
        with_host_df.join(paths_df, "host", "left"),
        struct(sanitize_utf8("html").alias("html"), "paths"),
        main_texts,
        "text STRING, path STRING",
        keep=["page_id", "url", "paths"],
    )
    is_consensus_path = coalesce(map_contains_key("paths", col("path")), lit(False))
    n_chars = length("text").cast("long")
    return extracted_df.select(
        "page_id",
        "url",
        "text",
        n_chars.alias("n_chars"),
        "path",
        is_consensus_path.alias("by_consensus"),
    )
