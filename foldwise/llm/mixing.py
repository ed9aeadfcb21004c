"""Mix sources according to target weights, using only DataFrame operations.

1. Each source gets a target word count: its share of the budget, capped by the epoch limit.
2. Its documents are concatenated in shuffled order and repeated until the target is reached. This
   stream is split into blocks, and the block count is the source's exact quota.
3. A tree of hypergeometric draws (:mod:`foldwise.llm.quota_tree`) splits the quotas across the
   output shards. Shards are evenly sized, and each has the composition of a random sample.
4. Each source's blocks are permuted, and each shard is assigned a disjoint range of them.
5. Documents are shuffled within each shard.

All randomness comes from key hashes, so the mix is deterministic across reruns, retries and file
layouts.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from foldwise.functions.columns import constant_array, quoted
from foldwise.functions.numbers import total
from foldwise.llm.quota_tree import split_quotas
from foldwise.llm.rows import row_content_hash, row_to_struct, build_doc_key
from foldwise.llm.text import word_count
from foldwise.workspace import materialize

# Each source's shuffled order is split into 2^BUCKET_BITS buckets, which are summed independently.
BUCKET_BITS = 12


@dataclass(frozen=True)
class MixSettings:
    """Configuration for mixing sources.

    ``budget`` is a fraction of the total word count, and each source is read at most ``max_epochs``
    times. The shard count is derived from ``shard_words``, with a minimum of ``least_shards``.
    """

    budget: float = 1.0
    max_epochs: int = 3
    block_words: int = 2**12
    shard_words: int = 2**22
    least_shards: int = 8
    seed: int = 0

    def draw(self, salt: str, *keys: Column | str) -> Column:
        """Return a pseudorandom long determined only by the seed, salt and keys."""
        return xxhash64(lit(f"{salt}:{self.seed}"), *keys)


def weights_by_source(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Return an expression that looks up the weight by source name."""
    weight = when(lit(False), default)
    for source, value in weights.items():
        weight = weight.when(col("source").eqNullSafe(source), value)
    return weight.otherwise(default)


def cyclic_weights(pattern: Sequence[float]) -> Column:
    """Assign weights by cycling ``pattern`` over the sources in code point order, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return constant_array(list(pattern), "DOUBLE")[source_index % len(pattern)]


def _with_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess until no source exceeds its cap.

    Uses water-filling: sources saturate in order of cap divided by weight. For each source,
    assuming all earlier ones are saturated gives a candidate level (words per unit of weight) for
    the rest. The true level is the maximum of these candidates.
    """
    weight = col("weight")
    cap = when(weight > 0, col("source_size") * settings.max_epochs).otherwise(0)
    global_window = Window.partitionBy()
    ascending_window = Window.orderBy(try_divide(cap, weight), "source")
    saturated_words = F.sum(cap).over(ascending_window) - cap
    descending_window = Window.orderBy(try_divide(cap, weight).desc(), desc("source"))
    remaining_weight = F.sum(weight).over(descending_window)
    budget = F.sum("source_size").over(global_window) * settings.budget
    levels = sources.withColumn(
        "level", try_divide(budget - saturated_words, remaining_weight)
    )
    target = least(cap.cast("double"), F.max("level").over(global_window) * weight)
    return levels.withColumn("target", target).drop("level")


def _with_offsets(
    df: DataFrame, amount: Column, sort_key: Column, tiebreaker: str
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``amount`` per source in ``sort_key`` order."""
    df = df.withColumn("shuffled", sort_key)
    df = df.withColumn("bucket", shiftright("shuffled", 64 - BUCKET_BITS))
    buckets = df.groupBy("source_key", "bucket").agg(F.sum(amount).alias("amount"))
    source_window = Window.partitionBy("source_key").orderBy("bucket")
    base_offset = (F.sum("amount").over(source_window) - col("amount")).alias("carried")
    bucket_window = Window.partitionBy("source_key", "bucket").orderBy(
        "shuffled", tiebreaker
    )
    running_total = F.sum(amount).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = df.join(
        buckets.select("source_key", "bucket", base_offset), ["source_key", "bucket"]
    )
    offsets = joined.withColumn("offset", col("carried") + running_total - amount)
    return offsets.drop("shuffled", "bucket", "carried")


def _assign_blocks_to_shards(
    sources: DataFrame, n_shards: int, settings: MixSettings
) -> DataFrame:
    quota = ceil(col("target") / settings.block_words).alias("quota")
    quotas = split_quotas(sources.select("source_key", quota), n_shards, settings.seed)
    slots = quotas.filter("blocks > 0").withColumn(
        "seat", explode(sequence(lit(1), "blocks"))
    )
    slots = slots.select("source_key", struct("shard", "seat").alias("seat"))
    permuted = _with_offsets(
        slots, lit(1), settings.draw("block", "source_key", "seat"), "seat"
    )
    return permuted.select("source_key", col("offset").alias("block"), "seat.shard")


def _row_key(docs: DataFrame) -> Column:
    """Build a key that matches only for rows that are identical in all columns."""
    return build_doc_key(docs, row_content_hash(docs)).alias("row_key")


@dataclass(frozen=True)
class MixPlan:
    """Sampling and sharding plan for a mix. The planning tables contain no document text.

    ``sources`` has the columns ``source, source_size, weight, target``. ``documents`` has one row
    per input row. ``placements`` has one row per sampled copy, with its ``epoch`` and ``shard``.
    """

    docs: DataFrame
    settings: MixSettings
    shards: int
    sources: DataFrame
    documents: DataFrame
    placements: DataFrame

    def report(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, source`` for each input row.

        All quantities are in words.
        """
        join_keys = ["source_key", "offset", "size"]
        sampled_words = self.placements.groupBy(*join_keys).agg(
            F.sum("size").alias("taken")
        )
        return self.documents.join(sampled_words, join_keys, "left").select(
            "row_key.doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "source",
        )

    def rows(self, output: str | None = None) -> DataFrame:
        """Return the mixed rows with the input schema, shuffled, in one partition per shard.

        If ``output`` is given, that column is set to a struct of ``shard`` and ``epoch``.
        """
        rows = self.docs.select(
            _row_key(self.docs), row_to_struct(self.docs).alias("row")
        )
        sampled = rows.dropDuplicates(["row_key"]).join(self.placements, "row_key")
        shuffled = sampled.repartitionById(self.shards, "shard").sortWithinPartitions(
            self.settings.draw("shuffle", "source_key", "offset", "epoch")
        )
        if output is None:
            return shuffled.select("row.*")
        row = col("row").withField(quoted(output), struct("shard", "epoch"))
        return shuffled.select(row.alias("row")).select("row.*")


def plan_mix(
    docs: DataFrame, weight: Column, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Build a mix plan for ``docs``, which must have ``doc_id``, ``source`` and ``text`` columns.

    ``weight`` is evaluated on a table of ``source`` and ``source_size``; see
    :func:`weights_by_source` and :func:`cyclic_weights`. That table is processed in a single task,
    which scales to thousands of sources but not millions. Sources with a null or non-positive
    weight are excluded.

    Documents are never split. A copy is sampled if its midpoint falls within the target, so each
    source deviates from its target by at most half a document. Null is treated as a regular source.
    Texts that are null or contain no words have size 0 and are never sampled. Each row is a separate
    document, even if it is a duplicate or has a null ID. Other columns are preserved.
    """
    sizes = materialize(
        docs.select(_row_key(docs), "source", word_count("text").alias("size"))
    )
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumns(
        {
            "source_key": row_number().over(Window.orderBy("source")) - 1,
            "weight": greatest(weight.cast("double"), lit(0.0)),
        }
    )
    sources = materialize(_with_targets(sources, settings))
    target_words = sources.agg(total(ceil("target"))).first()[0]
    n_shards = max(
        settings.least_shards, math.ceil(target_words / settings.shard_words)
    )

    same_source = col("own_source").eqNullSafe(col("source"))
    keyed = sizes.withColumnRenamed("source", "own_source").join(sources, same_source)
    sort_key = settings.draw("order", "row_key")
    doc_offsets = _with_offsets(
        keyed.drop("own_source"), col("size"), sort_key, "row_key"
    )
    documents = materialize(doc_offsets)

    midpoint = col("epoch") * col("source_size") + col("offset") + col("size") / 2
    copies = (
        documents.filter("size > 0")
        .withColumn("epoch", explode(sequence(lit(0), lit(settings.max_epochs - 1))))
        .filter(midpoint < col("target"))
        .withColumn("block", floor(midpoint / settings.block_words))
    )
    placements = copies.join(
        _assign_blocks_to_shards(sources, n_shards, settings), ["source_key", "block"]
    )
    return MixPlan(docs, settings, n_shards, sources, documents, placements)
