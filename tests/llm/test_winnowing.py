"""Winnowing, against a rolling hash in a plain loop. All text is made up for the tests."""

import random
import re

import pytest
import xxhash
from pyspark.sql.functions import col

from foldwise.llm import winnowing
from foldwise.llm.winnowing import (
    BASE,
    MODULUS,
    Winnower,
    jaccard_similarity,
    add_fingerprints,
)
from foldwise.sources.tables import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_or_cartesian_nodes,
    documents,
    generate_words,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows


def compute_reference_fingerprints(text, gram, window):
    token_hashes = [
        xxhash.xxh64_intdigest(token.encode(), seed=42) >> (64 - winnowing.HASH_BITS)
        for token in re.findall(winnowing.TOKEN_PATTERN, (text or "").lower())
    ]
    gram = min(gram, len(token_hashes))
    hashes = []
    rolling_hash = 0
    for position, token_hash in enumerate(token_hashes):
        outgoing_term = (
            token_hashes[position - gram] * BASE**gram if position >= gram else 0
        )
        rolling_hash = (rolling_hash * BASE + token_hash - outgoing_term) % MODULUS
        if position >= gram - 1:
            hashes.append(rolling_hash)
    positions = range(len(hashes))
    starts = positions[: max(len(hashes) - window + 1, 1)]
    windows = [positions[start : start + window] for start in starts]
    min_positions = {
        min(reversed(window_positions), key=hashes.__getitem__)
        for window_positions in windows
    }
    return [(position, hashes[position]) for position in sorted(min_positions)]


@pytest.mark.parametrize(("gram", "window"), [(5, 4), (1, 1), (2, 7)])
def test_fingerprints_match_reference(spark, gram, window):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("aab", k=length)) for length in range(40)]
    texts += [*EDGE_CASE_TEXTS, "tie " * 30, " ".join(generate_words(0, 40_000))]
    fingerprinted_df = add_fingerprints(documents(spark, texts), Winnower(gram, window))
    expected = [compute_reference_fingerprints(text, gram, window) for text in texts]
    assert sorted(fingerprinted_df.select("doc_id", "fingerprint").collect()) == [
        *enumerate(expected)
    ]


def create_fingerprinted_pairs_df(spark, text_pairs):
    rows = [(i, *pair) for i, pair in enumerate(text_pairs)]
    pairs_df = create_literal_df(spark, rows, "i INT, a STRING, b STRING")
    return add_fingerprints(
        add_fingerprints(pairs_df, text="a", output="a"), text="b", output="b"
    )


def test_detects_shared_passage_of_guaranteed_length_at_correct_position(spark):
    length = Winnower().guarantee

    def pad_passage(passage, offset, seed):
        padding = [f"o{seed}x{position}" for position in range(offset + 20)]
        return " ".join([*padding[:offset], *passage, *padding[offset:]])

    text_pairs = [
        (
            pad_passage(generate_words(i, length), i, 1),
            pad_passage(generate_words(i, length), 9, 2),
        )
        for i in range(60)
    ]
    text_pairs.append(
        (
            pad_passage(generate_words(0, 4), 5, 1),
            pad_passage(generate_words(0, 4), 5, 2),
        )
    )
    shared = winnowing.shared_fingerprint_entries(col("a"), col("b"))
    matched_df = create_fingerprinted_pairs_df(spark, text_pairs).withColumn(
        "shared", shared
    )
    *guaranteed_matches, (_, short_passage_entries) = collect_sorted_rows(
        matched_df, "i", "shared"
    )
    assert not short_passage_entries
    for start, entries in guaranteed_matches:
        assert entries and all(
            start <= entry.position <= start + length - 5 for entry in entries
        )


def test_shared_entries_match_set_lookup_for_long_and_repetitive_texts(spark):
    words = generate_words(1, 60_000)
    text_pairs = [
        (" ".join(words * 2), " ".join(words[20_000:])),
        ("tie " * 30, "tie " * 9),
    ]
    text_pairs += [(None, "a"), ("a", None), ("a", "a")]
    shared = winnowing.shared_fingerprint_entries(col("a"), col("b"))
    for row in (
        create_fingerprinted_pairs_df(spark, text_pairs)
        .withColumn("shared", shared)
        .collect()
    ):
        b_hashes = {entry.hash for entry in row.b}
        assert row.shared == [entry for entry in row.a if entry.hash in b_hashes]


def test_jaccard_similarity_reflects_text_overlap(spark):
    words = generate_words(1, 3_000)
    text = " ".join(words)
    half_shared_text = " ".join(words[:1_500] + generate_words(2, 1_500))
    text_pairs = [
        (text, "\n".join(words).upper()),
        (text, half_shared_text),
        (text, "other"),
        (None, ""),
        ("a", ""),
    ]
    similarity_df = create_fingerprinted_pairs_df(spark, text_pairs).withColumn(
        "near", jaccard_similarity(col("a"), col("b"))
    )
    one_third = pytest.approx(1 / 3, abs=0.03)
    assert [score for _, score in collect_sorted_rows(similarity_df, "i", "near")] == [
        1,
        one_third,
        0,
        1,
        0,
    ]


def test_preserves_other_columns_and_duplicates_without_shuffle_or_udfs(spark):
    docs = add_conflicting_columns(
        documents(spark, ["a b", "a b"], ids=[None, None]), "fingerprint", "hash"
    )
    fingerprinted_df = add_fingerprints(docs)
    first_row, second_row = fingerprinted_df.collect()
    assert (first_row, fingerprinted_df.columns, first_row.hash) == (
        second_row,
        docs.columns,
        "hash",
    )
    assert "Exchange" not in get_physical_plan(fingerprinted_df)
    assert_no_python_or_cartesian_nodes(fingerprinted_df)
    assert add_fingerprints(documents(spark, [])).isEmpty()
