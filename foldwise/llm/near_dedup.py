"""Cluster near-duplicate documents using bottom-k MinHash sketches.

1. Each text is sketched as the k smallest values of a single hash function over its shingles.
   Exact duplicates are collapsed into one *entry*.
2. An inverted index is built from the sketch values with prefix filtering. Similar sketches differ
   in few values, so they must share one of their rarest, and each entry is indexed under only
   those. Boilerplate therefore creates no long posting lists, and entries with enough unique values
   are not indexed at all.
3. Entries that share a posting list are filtered by the similarity estimated from their union
   sketch. The remaining candidates are verified on the full shingle sets.

Step 3 never materializes all pairs of a posting list. Large lists are first pruned of entries that
have too many unique shingles, counted exactly, to reach the threshold with any other entry. The
rest are grouped into bounded-size blocks by *leader*, the most representative entry of their longest
list, which resolves a cluster of near duplicates in linear time. Lists that still span multiple
components are then compared block by block, skipping pairs that are already connected. This last
stage is quadratic in the number of texts that consist almost entirely of shared passages but are
not similar to each other; it is distributed across many tasks.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_sort,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    inline,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from foldwise.llm.components import connected_components, with_component
from foldwise.llm.grouping import aggregate_by_key
from foldwise.llm.kernels.shingles import Matcher
from foldwise.llm.rows import document_key, row_content_hash, row_to_struct, hash128
from foldwise.llm.tasks import map_column
from foldwise.llm.text import null_to_empty, sanitize_utf8
from foldwise.operators.ordering import GlobalOrder
from foldwise.operators.ranking import top_n_per_group
from foldwise.workspace import ScratchTable, materialize

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
SKETCH_SIZE = 64
# Probability that the sketch rejects a pair exactly at the threshold. It drops quickly above that.
FALSE_NEGATIVE_RATE = 1e-9
# Longer posting lists are pruned before comparison. This affects performance only, not results.
LARGE_POSTING_LIST_SIZE = 64
# Target text size per block. Each text counts as at least MIN_BYTES.
BLOCK_BYTES = 2 * 2**20
MIN_BYTES = 2 * 2**10


def compute_max_misses(threshold: float, sketch_size: int) -> int:
    """Return the maximum number of unshared values to allow in a pair's union sketch.

    A similar pair exceeds this bound with probability at most ``FALSE_NEGATIVE_RATE``.
    """
    tail_prob = 0.0
    for misses in range(sketch_size, 0, -1):
        hits = sketch_size - misses
        tail_prob += (
            math.comb(sketch_size, misses) * (1 - threshold) ** misses * threshold**hits
        )
        if tail_prob > FALSE_NEGATIVE_RATE:
            return misses
    return 0


def _sketches(docs: DataFrame, matcher: Matcher) -> DataFrame:
    keyed = docs.select(
        document_key(docs),
        hash128(null_to_empty("text")).alias("content"),
        greatest(octet_length("text"), lit(MIN_BYTES)).alias("weight"),
        "text",
    )
    schema = "n_shingles BIGINT, sketch ARRAY<BIGINT>"
    return map_column(
        keyed, sanitize_utf8("text"), matcher.sketch, schema, keyed.columns[:-1]
    )


def _build_entries(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct text, with an entry ID that is stable once materialized."""
    aggs = [
        first(name).alias(name)
        for name in ("document", "weight", "n_shingles", "sketch")
    ]
    distinct = sketches.groupBy("content").agg(
        F.min("document.doc_id").alias("first_id"), *aggs
    )
    return distinct.withColumn("entry", monotonically_increasing_id())


def _index_entries(entries: DataFrame, matcher: Matcher) -> DataFrame:
    """Return the entries that pass prefix filtering, with their index values in ``listed``."""
    postings = entries.select("entry", explode("sketch").alias("value"))
    shared_values = aggregate_by_key(postings, "value", holders=count("*")).filter(
        "holders > 1"
    )
    values_by_frequency = sort_array(collect_list(struct("holders", "value"))).alias(
        "shared"
    )
    postings_by_entry = postings.join(shared_values, "value").groupBy("entry")
    overlapping = postings_by_entry.agg(
        values_by_frequency, F.sum("holders").alias("company")
    )

    # For two similar sets, each set difference contains at most excess * n shingles.
    max_diff = expr(
        f"n_shingles * {matcher.excess.numerator} DIV {matcher.excess.denominator}"
    )
    sketch_len = least("n_shingles", lit(matcher.sketch_size))
    prefix_len = (
        least(max_diff, lit(matcher.max_misses)) + 1 - (sketch_len - size("shared"))
    )
    prefix = F.slice("shared", 1, prefix_len.cast("int"))
    return (
        overlapping.join(entries, "entry")
        .filter(prefix_len > 0)
        .select(
            "entry",
            "document",
            "first_id",
            "weight",
            "n_shingles",
            (-col("company") / sketch_len).alias("rarity"),
            prefix["value"].alias("listed"),
            (array_max(prefix["holders"]) > LARGE_POSTING_LIST_SIZE).alias(
                "is_crowded"
            ),
        )
    )


def _with_unique_shingles(indexed: DataFrame, matcher: Matcher) -> DataFrame:
    """Replace ``text`` with ``own``, the number of shingles unique to each entry.

    Uniqueness is measured among ``is_crowded`` entries only. All other entries get 0.
    """
    hot_entries = indexed.filter("is_crowded")
    sets = map_column(
        hot_entries, col("text"), matcher.sets, "shingles ARRAY<BIGINT>", ["entry"]
    )
    postings = sets.select("entry", explode("shingles").alias("shingle"))
    entry_if_unique = when(count("*") == 1, F.min("entry")).alias("entry")
    unique_shingles = postings.groupBy("shingle").agg(entry_if_unique).dropna()
    unique_counts = unique_shingles.groupBy("entry").agg(count("*").alias("own"))
    entry_stats = (
        indexed.drop("text").join(unique_counts, "entry", "left").fillna({"own": 0})
    )
    return entry_stats.withColumn("oddness", struct("rarity", "own", "entry"))


def _with_leader(entry_stats: DataFrame, matcher: Matcher) -> DataFrame:
    """Prune entries that cannot match from large posting lists, and add ``leader``.

    An entry's leader is the most representative entry of its longest remaining list.
    """
    postings = entry_stats.withColumn("value", explode("listed"))
    list_stats = aggregate_by_key(
        postings,
        "value",
        members=count("*"),
        head=F.min("oddness"),
        least_own=F.min("own"),
        least_size=F.min("n_shingles"),
    )
    # The symmetric difference of two similar sets is at most excess times their intersection.
    max_intersection = col("n_shingles") - col("own")
    min_difference = col("own") + greatest(
        "least_own", col("least_size") - max_intersection
    )
    excess = matcher.excess
    can_match = (
        min_difference * excess.denominator <= max_intersection * excess.numerator
    )
    candidates = postings.join(list_stats.filter("members > 1"), "value").filter(
        can_match | (col("members") <= LARGE_POSTING_LIST_SIZE)
    )
    return candidates.groupBy("entry", "first_id", "weight", "oddness").agg(
        collect_list("value").alias("listed"),
        F.min(struct(-col("members"), "head"))["head"]["entry"].alias("leader"),
        F.min("entry").alias("component"),
    )


def _assign_blocks(entries: DataFrame) -> DataFrame:
    """Split each leader's entries into blocks, keeping entries of the same component adjacent."""
    order = GlobalOrder(entries, order_by=["component", "entry"], group_by=["leader"])
    block_index = expr(f"(filled - weight) DIV {BLOCK_BYTES}")
    totals = order.running_totals(filled=col("weight"))
    return totals.withColumn("block", struct("leader", block_index.alias("part"))).drop(
        "filled"
    )


def _find_matching_pairs(
    assignments: DataFrame, texts: DataFrame, matcher: Matcher
) -> DataFrame:
    """Compare entries within each ``tile`` and return edges between matching components."""
    df = assignments.join(texts, "entry").select(
        "tile", "is_second", "component", "listed", "text"
    )
    tiles = df.groupBy("tile")
    return tiles.applyInArrow(
        lambda tile: matcher.link(tile), "node BIGINT, component BIGINT"
    )


def _assign_leader_tiles(candidates: DataFrame) -> DataFrame:
    """Create one tile per block, replicating the leader into blocks that do not contain it."""
    blocks = candidates.groupBy("block").agg(
        expr("bool_or(entry = leader) AS has_leader")
    )
    replicas = blocks.filter("NOT has_leader").select(
        "block", col("block.leader").alias("entry")
    )
    assignments = candidates.unionByName(
        replicas.join(candidates.drop("block"), "entry")
    )
    return assignments.withColumns({"tile": col("block"), "is_second": lit(False)})


def _has_multiple_values(col_name: str) -> Column:
    return F.min(col_name) != F.max(col_name)


def _find_unresolved_entries(candidates: DataFrame) -> DataFrame:
    """Return the entries of posting lists that span multiple blocks and multiple components.

    ``open_lists`` identifies those lists and flags whether the entry is in a different component
    from each list's representative.
    """
    cols = ["entry", "leader", "component", "weight"]
    postings = candidates.select(
        *cols, "block", "oddness", explode("listed").alias("value")
    )
    list_stats = aggregate_by_key(
        postings,
        "value",
        is_open=_has_multiple_values("block") & _has_multiple_values("component"),
        main=min_by("component", "oddness"),
    )
    membership = struct("value", (col("component") != col("main")).alias("is_apart"))
    postings_by_entry = postings.join(list_stats.filter("is_open"), "value").groupBy(
        *cols
    )
    return postings_by_entry.agg(collect_list(membership).alias("open_lists"))


def _assign_cross_block_tiles(entries: DataFrame) -> DataFrame:
    """Create one tile per pair of blocks in an unresolved posting list.

    A pair is skipped if both blocks lie within the component of the list's representative. Each
    tile contains only entries from the lists that require it.
    """
    postings = entries.select("block", "entry", "component", inline("open_lists"))
    blocks = postings.groupBy("value", "block").agg(
        bool_or("is_apart").alias("is_apart")
    )
    disconnected = blocks.filter("is_apart").select(
        "value", col("block").alias("other")
    )
    block_pair = array_sort(array_distinct(array("block", "other")))
    tiles = (
        blocks.join(disconnected, "value")
        .select("value", block_pair.alias("tile"))
        .distinct()
    )
    sides = tiles.select("value", "tile", posexplode("tile").alias("side", "block"))
    joined = sides.join(postings, ["value", "block"]).withColumn(
        "is_second", col("side") == 1
    )
    assignments = joined.groupBy("tile", "is_second", "entry", "component")
    return assignments.agg(collect_list("value").alias("listed"))


def _cluster_candidates(
    candidates: DataFrame, texts: DataFrame, matcher: Matcher
) -> DataFrame:
    components = connected_components(
        _find_matching_pairs(_assign_leader_tiles(candidates), texts, matcher)
    )
    unresolved = materialize(
        _find_unresolved_entries(with_component(candidates, "entry", components))
    )
    if unresolved.isEmpty():
        return components
    assignments = _assign_cross_block_tiles(materialize(_assign_blocks(unresolved)))
    return connected_components(
        components.union(_find_matching_pairs(assignments, texts, matcher))
    )


def _build_duplicate_groups(
    docs: DataFrame, threshold: float, shingle_words: int, sketch_size: int
) -> DataFrame:
    if not 0 < threshold <= 1 or min(shingle_words, sketch_size) < 1:
        raise ValueError("the threshold must lie in (0, 1], and sizes must be positive")
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    matcher = Matcher(
        shingle_words,
        exact_threshold,
        sketch_size,
        compute_max_misses(threshold, sketch_size),
    )

    sketches = materialize(_sketches(docs, matcher))
    entries = materialize(_build_entries(sketches))
    texts = docs.select(document_key(docs), sanitize_utf8("text").alias("text"))
    indexed = texts.join(_index_entries(entries, matcher), "document").dropDuplicates(
        ["document"]
    )
    with ScratchTable(indexed) as indexed:
        with ScratchTable(_with_unique_shingles(indexed, matcher)) as entry_stats:
            leader_table = ScratchTable(_with_leader(entry_stats, matcher))
        with leader_table as entries_with_leader:
            candidates = materialize(_assign_blocks(entries_with_leader))
        components = _cluster_candidates(
            candidates, indexed.select("entry", "text"), matcher
        )

    clustered = with_component(
        candidates.select("entry", "first_id"), "entry", components
    )
    labeled = clustered.join(
        aggregate_by_key(clustered, "component", group_id=F.min("first_id")),
        "component",
    )
    groups_by_content = entries.join(
        labeled.select("entry", "group_id"), "entry", "left"
    ).select("content", coalesce("group_id", "first_id").alias("component_id"))
    doc_id = col("document.doc_id")
    component_id = when(col("n_shingles") > 0, col("component_id")).otherwise(doc_id)
    return sketches.join(groups_by_content, "content").select(
        "document",
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    sketch_size: int = SKETCH_SIZE,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Each document is represented by the 64-bit hashes of its distinct shingles of ``shingle_words``
    words, after ASCII lowercasing. A shorter text forms a single shingle. Documents are linked if
    the Jaccard similarity of their shingle sets is at least ``threshold``. ``component_id`` is the
    smallest ID in the connected component, and ``kept`` is true for the document with that ID.

    Texts that are null or contain no words are never linked. Matching uses only the text, so
    duplicate rows get the same result and a reused ID may appear in multiple components. Null IDs
    sort last. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    groups = _build_duplicate_groups(docs, threshold, shingle_words, sketch_size)
    return groups.select("document.doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    sketch_size: int = SKETCH_SIZE,
) -> DataFrame:
    """Return the rows marked ``kept`` with all input columns, deduplicated by ID and text."""
    retained = _build_duplicate_groups(
        docs, threshold, shingle_words, sketch_size
    ).filter("kept")
    rows = docs.select(document_key(docs), row_content_hash(docs), row_to_struct(docs))
    deduped = top_n_per_group(
        rows.toDF("document", "tie", "row"), ["document"], ["tie"], 1
    )
    return deduped.join(retained, "document", "left_semi").select("row.*")
