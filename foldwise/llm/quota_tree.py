"""Random allocation of exact quotas to shards, using a binary tree and built-in functions.

Each node splits its per-source counts between its two children with a multivariate hypergeometric
sample. This is equivalent to shuffling all blocks and splitting them into equal shards, but only
counts pass through the tree. The lower levels are distributed across the cluster.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    collect_list,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    xxhash64,
    zip_with,
)

from foldwise.functions.columns import let, named_struct
from foldwise.functions.numbers import total

# Sampling only considers values within SAMPLING_RADIUS * (stddev + 1) of the mean.
# The tail probability outside that range is below double precision.
SAMPLING_RADIUS = 10
LEVELS_PER_SHUFFLE = 6


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws, deterministically for the long ``seed``.

    Uses the Gumbel-max trick: a single pass over the candidate counts selects the one with the
    highest log-probability plus Gumbel noise.
    """
    failures = population - successes
    success_prob = successes / greatest(population, lit(1))
    radius = SAMPLING_RADIUS * (sqrt(draws * success_prob * (1 - success_prob)) + 1)
    lower_bound = greatest(
        lit(0), draws - failures, floor(draws * success_prob - radius)
    )
    upper_bound = least(successes, draws, ceil(draws * success_prob + radius))

    def update_best(acc: Column, count: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, count), 12) + 0.5) / 2.0**52
        candidate = named_struct(
            score=acc["log_chance"] - log(-log(uniform)), count=count
        )
        pmf_ratio = (
            (successes - count)
            / (count + 1)
            * (draws - count)
            / (failures - draws + count + 1)
        )
        return named_struct(
            log_chance=acc["log_chance"] + log(pmf_ratio),
            best=greatest(acc["best"], candidate),
        )

    initial_best = named_struct(score=lit(-math.inf), count=lower_bound)
    initial = named_struct(log_chance=lit(0.0), best=initial_best)
    return aggregate(sequence(lower_bound, upper_bound), initial, update_best)["best"][
        "count"
    ]


def _sample_multivariate_hypergeometric(
    counts: Column, population: Column, draws: Column, seed: Column
) -> Column:
    """Sample from ``counts`` without replacement, using one conditional sample per source."""

    def sample_source(acc: Column, count: Column) -> Column:
        remaining_population = acc["left"]
        remaining_draws = acc["wanted"]
        samples = acc["dealt"]
        return let(
            sample_hypergeometric(
                remaining_population,
                count,
                remaining_draws,
                xxhash64(seed, size(samples)),
            ),
            lambda sample: named_struct(
                left=remaining_population - count,
                wanted=remaining_draws - sample,
                dealt=array_append(samples, sample),
            ),
        )

    initial = named_struct(
        left=population, wanted=draws, dealt=array().cast("array<bigint>")
    )
    return aggregate(counts, initial, sample_source)["dealt"]


def split_quotas(quotas_df: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Split ``source_key, quota`` rows into ``shard, source_key, blocks``; keys are zero-based.

    Each source's blocks sum to its quota, and shard sizes differ by at most one block.
    """
    counts = sort_array(collect_list(struct("source_key", "quota")))["quota"]
    nodes_df = quotas_df.agg(counts.alias("counts"), total(col("quota")).alias("room"))
    nodes_df = nodes_df.withColumns({"shard": lit(0), "width": lit(num_shards)})

    capacity = col("room")
    shard = col("shard")
    width = col("width")
    left_width = shiftright(width, 1)
    right_width = width - left_width
    left_capacity = expr("room * shiftright(width, 1) DIV width")

    def split_node(left_counts: Column) -> Column:
        right_counts = zip_with(
            "counts", left_counts, lambda parent, left: parent - left
        )
        return array(
            named_struct(
                counts=left_counts, room=left_capacity, shard=shard, width=left_width
            ),
            named_struct(
                counts=right_counts,
                room=capacity - left_capacity,
                shard=shard + left_width,
                width=right_width,
            ),
        )

    left_sample = _sample_multivariate_hypergeometric(
        col("counts"), capacity, left_capacity, xxhash64(lit(seed), shard, width)
    )
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes_df = nodes_df.select(inline(let(left_sample, split_node))).filter(
            width > 0
        )
        if level % LEVELS_PER_SHUFFLE == 0:
            nodes_df = nodes_df.repartition(
                quotas_df.sparkSession.sparkContext.defaultParallelism, shard
            )
    return nodes_df.select(shard, posexplode("counts").alias("source_key", "blocks"))
