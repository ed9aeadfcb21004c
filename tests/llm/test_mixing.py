"""Source mixing tests that check targets against a reference and verify sampling distributions."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from foldwise.llm import queries
from foldwise.llm.mixing import MixSettings, weights_by_source, plan_mix, cyclic_weights
from foldwise.llm.quota_tree import sample_hypergeometric, split_quotas
from foldwise.sources.tables import create_literal_df
from tests.llm.support import (
    assert_no_python_or_cartesian_nodes,
    documents,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

SMALL_BLOCKS = MixSettings(block_words=16)


def reference_reallocate(sizes, weights):
    capped = {}
    while True:
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        over_cap = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * uncapped[source] > 3 * sizes[source]
        }
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= over_cap


def assert_meets_source_targets(rows):
    by_source = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.source is None, row.source)):
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    targets = reference_reallocate(
        sizes, {source: 1 + i % 3 for i, source in enumerate(sizes)}
    )
    for source, source_rows in by_source.items():
        max_doc_size = max(row.size for row in source_rows)
        epochs = targets[source] / max(sizes[source], 1)
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max_doc_size / 2 + 1e-6
        )
        for row in source_rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(targets[source]),
            )
            assert row.taken in (
                math.floor(epochs) * row.size,
                math.ceil(epochs) * row.size,
            )


@pytest.fixture(scope="module")
def uneven(spark):
    rng = random.Random(0)
    sources = (
        ["big"] * 150
        + ["Tiny", "é", "🙂", "￮", "", None] * 4
        + ["mid"] * 40
        + ["blank"]
    )
    texts = ["w " * rng.randint(1, 30) for _ in sources[:-1]] + [" "]
    texts[:5] = [None, "", "same row", "same row", "w " * 400]
    ids = [0, 1, 2, 2, None, None, *range(6, len(texts))]
    return add_conflicting_columns(
        documents(spark, texts, ids, sources), "size", "shard", "row_key", "epoch"
    )


def test_mix_meets_source_targets_and_rows_match_plan(uneven):
    mix = plan_mix(uneven, cyclic_weights([1, 2, 3]), SMALL_BLOCKS)
    report = mix.report().collect()
    assert len(report) == uneven.count()
    assert_meets_source_targets(report)
    assert_no_python_or_cartesian_nodes(mix.rows())
    assert mix.rows().columns == uneven.columns

    mixed_rows = (
        mix.rows(output="place").withColumn("partition", spark_partition_id()).collect()
    )
    sampled_words = Counter()
    planned_words = Counter()
    for row in mixed_rows:
        sampled_words[row.doc_id] += len(row.text.split())
        assert (row.partition, row.shard) == (row.place.shard, "shard")
    for row in report:
        planned_words[row.doc_id] += row.taken
    assert sampled_words == planned_words
    assert {row.partition for row in mixed_rows} == set(range(mix.shards))


def test_mix_depends_on_seed_but_not_input_partitioning(uneven):
    def collect_mix(docs, seed):
        settings = MixSettings(budget=0.5, block_words=16, seed=seed)
        mix = plan_mix(docs, weights_by_source({"big": 1, "mid": 2, None: 1}), settings)
        return mix.rows().select("doc_id", "source").collect()

    baseline = collect_mix(uneven, 0)
    assert {row.source for row in baseline} == {"big", "mid", None}
    assert baseline == collect_mix(uneven.repartition(5), 0) != collect_mix(uneven, 1)


def test_empty_input_or_null_weights_sample_nothing(spark):
    assert plan_mix(documents(spark, []), lit(1)).rows().isEmpty()
    report = plan_mix(documents(spark, [None, "a"]), lit(None)).report()
    assert collect_sorted_rows(report, "doc_id", "target", "taken") == [
        (0, 0.0, 0),
        (1, 0.0, 0),
    ]


@pytest.mark.parametrize(
    ("population", "marked", "drawn"), [(20, 7, 12), (9, 9, 4), (900, 300, 450)]
)
def test_samples_follow_hypergeometric_distribution(spark, population, marked, drawn):
    sizes = (lit(size).cast("long") for size in (population, marked, drawn))
    samples_df = spark.range(4_000).select(
        sample_hypergeometric(*sizes, col("id")).alias("hits")
    )
    observed_counts = dict(samples_df.groupBy("hits").count().collect())
    cdf_error = 0
    for hits in range(drawn + 1):
        n_combinations = math.comb(marked, hits) * math.comb(
            population - marked, drawn - hits
        )
        cdf_error += observed_counts.get(hits, 0) / 4_000 - n_combinations / math.comb(
            population, drawn
        )
        assert abs(cdf_error) < 0.03


@pytest.mark.parametrize("shards", [1, 7, 150])
def test_split_quotas_preserves_totals_and_balances_shards(spark, shards):
    quotas = [30_000, 0, 1, 14_999]
    quotas_df = create_literal_df(
        spark, enumerate(quotas), "source_key INT, quota BIGINT"
    )
    allocations = split_quotas(quotas_df, shards, seed=0).toPandas()
    assert allocations.groupby("source_key").blocks.sum().tolist() == quotas
    shard_sizes = allocations.groupby("shard").blocks.sum()
    assert shard_sizes.index.tolist() == list(range(shards))
    assert shard_sizes.max() - shard_sizes.min() <= 1
    if shards == 150:
        stddev = allocations[allocations.source_key == 0].blocks.std()
        assert stddev == pytest.approx(math.sqrt(300 * 2 / 9), rel=0.2)


def test_sample_corpus_mix_meets_source_targets(spark, medium_dir, corpus_sql):
    rows = queries.mixed_amounts(spark, medium_dir).collect()
    expected_sizes = corpus_sql(
        r"SELECT doc_id, len(regexp_extract_all(text, '[^\s\v]+')) FROM documents"
    )
    assert sorted(row[:2] for row in rows) == expected_sizes
    assert_meets_source_targets(rows)
