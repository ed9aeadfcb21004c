"""Exact top-k recommendations from a factor model, without scoring every user-movie pair.

Users are hash-partitioned into blocks, and movies are split into blocks by descending factor norm.
Each task scores one tile (a user block times a movie block) and returns the top k movies per user.

All users are scored against the small first block, which sets a score threshold for each of them.
A score cannot exceed the product of the two factor norms, so later blocks are pruned for a user
unless their maximum norm could still reach that threshold (Teflioudi, Gemulla and Mykytiuk, "LEMP",
SIGMOD 2015).
"""

from collections.abc import Mapping
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    floor,
    get,
    lit,
    sequence,
    sqrt,
    struct,
    transform,
    when,
)

from foldwise.functions.columns import constant_array
from foldwise.functions.draws import hash_bucket
from foldwise.learning import kernels
from foldwise.learning.factors import FactorModel
from foldwise.operators.joins import LookupTable, can_broadcast, force_shuffle_join
from foldwise.operators.ordering import GlobalOrder
from foldwise.operators.ranking import top_n_per_group, collect_ranked_lists
from foldwise.parallel import run_concurrently, task_count
from foldwise.workspace import materialize

DEFAULT_TOP_K = 5
USERS_PER_BLOCK = (2_000, 100_000)
# Blocks double in size from the first to the largest.
MOVIES_PER_BLOCK = (128, 4_096)
# Scores are rounded to float32, so a score may slightly exceed its upper bound.
ROUNDING_MARGIN = 1e-6

_RESULT_SCHEMA = "user_id BIGINT, place INT, movie_id BIGINT, score FLOAT"


def _with_rated(visits: DataFrame, excluded: DataFrame | None) -> DataFrame:
    """Add ``rated``, the excluded movies per user and block. The block size bounds each list."""
    if excluded is None:
        return visits.withColumn("rated", array().cast("array<bigint>"))
    join_keys = ["user_id", "movie_block"]
    rated_lists = excluded.groupBy(join_keys).agg(
        collect_set("movie_id").alias("rated")
    )
    return visits.join(rated_lists, join_keys, "left")


def _prune_exclusions(
    excluded: DataFrame, users_to_rescore: DataFrame, last_block: int
) -> DataFrame:
    """Drop exclusions that the second pass doesn't need, where possible without a shuffle."""
    block_limits = users_to_rescore.select("user_id", "last_block")
    block = col("movie_block")
    if not can_broadcast(block_limits):
        return excluded.filter(block.between(1, last_block))
    return excluded.join(broadcast(block_limits), "user_id").filter(
        block.between(1, col("last_block"))
    )


def _tile_winners(
    visits: DataFrame, movies: DataFrame, visit_counts: Mapping[int, int], count: int
) -> DataFrame:
    """Return the top ``count`` movies for each user and ``movie_block`` pair in ``visits``.

    Each movie block is replicated across tiles according to its user count in ``visit_counts``.
    Blocks without an entry are skipped.
    """

    def score_tile(tile_users: pa.Table, tile_movies: pa.Table) -> pa.Table:
        return kernels.top_k_in_tile(tile_users, tile_movies, count)

    tile_counts = [0] * (max(visit_counts) + 1)
    for block, user_count in visit_counts.items():
        tile_counts[block] = task_count(
            visits.sparkSession, user_count, USERS_PER_BLOCK
        )
    num_tiles = get(constant_array(tile_counts, "INT"), "movie_block")
    first_tile = get(
        constant_array([0, *accumulate(tile_counts)], "INT"), "movie_block"
    )
    user_side = visits.withColumn(
        "tile", first_tile + hash_bucket("user_id", num_tiles)
    )
    tile_ids = explode(
        when(num_tiles > 0, sequence(first_tile, first_tile + num_tiles - 1))
    )
    movie_side = movies.withColumn("tile", tile_ids)

    # Tiles are small but compute-heavy, so give each its own partition.
    by_user, by_movie = (
        side.repartitionById(sum(tile_counts), "tile").groupBy("tile")
        for side in (user_side, movie_side)
    )
    return by_user.cogroup(by_movie).applyInArrow(score_tile, _RESULT_SCHEMA)


def _assign_blocks_by_norm(movies: DataFrame, count: int) -> DataFrame:
    """Add ``movie_block`` by descending norm (``length``). Block 0 fits a full top-k list."""
    min_size, max_size = (max(size, count) for size in MOVIES_PER_BLOCK)
    doublings = (max_size // min_size).bit_length() - 1
    position = col("position")
    block_offset = sum(
        (position >= min_size * 2**step).cast("int") for step in range(doublings)
    )
    block = (
        (floor(position / (min_size * 2**doublings)) + block_offset)
        .cast("int")
        .alias("movie_block")
    )
    order = GlobalOrder(
        movies.withColumn("falling", -col("length")), ["falling", "movie_id"]
    )
    return materialize(
        order.numbered("position", first=0).select(*movies.columns, block)
    )


def _find_users_to_rescore(
    users: DataFrame, movies: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Return users whose threshold a later block could beat or tie, with the last such block."""
    block_norms = movies.groupBy("movie_block").agg(F.max("length"))
    max_norms = [norm for _, norm in sorted(block_norms.collect())]
    max_norms_col = constant_array(max_norms, "DOUBLE")

    def binary_search_step(block: Column, step: Column) -> Column:
        upper_bound = (
            get(max_norms_col, block + step) * col("length") * (1 + ROUNDING_MARGIN)
        )
        return when(upper_bound >= coalesce("score", lit(0)), block + step).otherwise(
            block
        )

    step_sizes = [2**bit for bit in reversed(range(len(max_norms).bit_length()))]
    last_block = aggregate(
        constant_array(step_sizes, "INT"), lit(0), binary_search_step
    ).alias("last_block")
    with_thresholds = users.join(
        thresholds.select("user_id", "score"), "user_id", "left"
    )
    return with_thresholds.select("user_id", "factors", last_block).filter(
        "last_block > 0"
    )


def recommend(
    model: FactorModel,
    count: int = DEFAULT_TOP_K,
    users: DataFrame | None = None,
    exclude: DataFrame | None = None,
) -> DataFrame:
    """Return each user's top movies as ``user_id``, ``place``, ``movie_id`` and ``score``.

    Ties go to the lower movie id. ``users`` restricts the result to its distinct ``user_id`` values
    that exist in the model; the model's user factors are then read only once. ``exclude`` holds
    ``user_id`` and ``movie_id`` pairs that must not be recommended.
    """
    norm = sqrt(model.dot("factors", "factors"))
    target_users = model.users.withColumn("length", norm)
    if users is not None:
        requested_ids = force_shuffle_join(users.select("user_id").distinct())
        target_users = materialize(target_users.join(requested_ids, "user_id"))
    assign_blocks = partial(
        _assign_blocks_by_norm, model.movies.withColumn("length", norm), count
    )
    user_count, movies = run_concurrently(
        target_users.sparkSession, target_users.count, assign_blocks
    )
    if exclude is not None:
        pairs = exclude.select("user_id", "movie_id")
        exclude = LookupTable(
            movies.select("movie_id", "movie_block"), "movie_id"
        ).join(pairs)
    visits = _with_rated(target_users.withColumn("movie_block", lit(0)), exclude)
    first_pass = materialize(_tile_winners(visits, movies, {0: user_count}, count))

    users_to_rescore = materialize(
        _find_users_to_rescore(
            target_users, movies, first_pass.filter(col("place") == count)
        )
    )
    last_block_counts = dict(users_to_rescore.groupBy("last_block").count().collect())
    if not last_block_counts:
        return first_pass
    blocks_desc = range(max(last_block_counts), 0, -1)
    visit_counts = dict(
        zip(
            blocks_desc,
            accumulate(last_block_counts.get(block, 0) for block in blocks_desc),
        )
    )
    visits = users_to_rescore.withColumn(
        "movie_block", explode(sequence(lit(1), "last_block"))
    )
    if exclude is not None:
        exclude = _prune_exclusions(exclude, users_to_rescore, max(last_block_counts))
    second_pass = _tile_winners(
        _with_rated(visits, exclude), movies, visit_counts, count
    )
    sort_order = [desc("score"), "movie_id"]
    return top_n_per_group(
        first_pass.unionByName(second_pass), ["user_id"], sort_order, count
    )


def find_similar_movies(model: FactorModel, count: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the nearest ``neighbors`` of each ``movie_id``, by descending cosine similarity.

    A movie is never its own neighbor. Movies with all-zero factors cannot be normalized and are
    excluded. Unit vectors allow no norm-based pruning, so every pair of blocks is scored.
    """
    with_norms = model.movies.withColumn(
        "length", sqrt(model.dot("factors", "factors"))
    )
    unit_vector = transform("factors", lambda x: (x / col("length")).cast("float"))
    normalized = with_norms.filter("length > 0").select(
        "movie_id", unit_vector.alias("factors")
    )
    queries = normalized.withColumnRenamed("movie_id", "user_id")
    self_pairs = normalized.select("movie_id", col("movie_id").alias("user_id"))
    top_matches = recommend(FactorModel(queries, normalized), count, exclude=self_pairs)
    neighbor = struct("movie_id", col("score").cast("double").alias("similarity"))
    neighbor_lists = collect_ranked_lists(
        top_matches, ["user_id"], neighbor, "neighbors"
    )
    return neighbor_lists.withColumnRenamed("user_id", "movie_id")
