"""Quality rules, against counting by hand and in SQL. All text is made up for the tests."""

import random
import re
from collections import Counter

import pytest

from foldwise.llm import queries, sql
from foldwise.llm.quality import QualityRule, drop_low_quality, judge_quality
from foldwise.llm.text import WORD_PATTERN
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_or_cartesian_nodes,
    documents,
    generate_words,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compute_reference_counts(text):
    words = re.findall(WORD_PATTERN, text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_indices = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    nonblank_lines = [
        line for line in text.split("\n") if re.search(WORD_PATTERN, line)
    ]
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(nonblank_lines) - len({*nonblank_lines}),
        len(repeated_indices),
    )


def get_quality_results(docs, *columns, **options):
    quality_df = judge_quality(docs, **options).select("doc_id", "quality.*")
    return [row[1:] for row in collect_sorted_rows(quality_df, "doc_id", *columns)]


def test_counts_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "A\n", "\n", "# ", "é🙂\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(80)]
    texts += [
        *EDGE_CASE_TEXTS,
        "x " * 6,
        " ".join(generate_words(0, 30_000) + generate_words(0, 20_000)),
    ]
    assert get_quality_results(documents(spark, texts), *COUNT_COLUMNS) == [
        compute_reference_counts(t or "") for t in texts
    ]


def test_each_rule_flags_matching_low_quality_text(spark):
    words = generate_words(1, 90)
    lines = [" ".join(words[start : start + 3]) for start in range(0, 90, 3)]
    failing_texts = {
        "n_words": " ".join(words[:9]),
        "mean_word_length": " ".join(word * 5 for word in words[:20]),
        "symbols_per_word": " | ".join(words),
        "stop_word_ratio": " ".join(word for word in words if word != "the"),
        "repeat_word_ratio": " ".join(words + words[:30]),
        "dup_line_ratio": "\nyes\nyes\n".join(generate_words(2, 90)[1::3])
        + " the the the",
        "bullet_line_ratio": "\n".join(f" - {line}" for line in lines),
        "ellipsis_line_ratio": "\n".join(f"{line}… " for line in lines),
    }
    actual = get_quality_results(
        documents(spark, ["\n".join(lines), *failing_texts.values()]),
        "kept",
        "failed_rules",
    )
    assert actual == [
        (True, []),
        *((False, [rule_name]) for rule_name in failing_texts),
    ]


def test_rule_bounds_are_inclusive_and_configurable(spark):
    docs = documents(spark, ["a b", "a b c", "a b c d"])
    assert get_quality_results(docs, "kept", rules=[QualityRule("n_words", 3, 3)]) == [
        (False,),
        (True,),
        (False,),
    ]
    assert get_quality_results(docs, "kept", rules=[]) == [(True,)] * 3
    with pytest.raises(ValueError, match="no such measure: charm"):
        judge_quality(docs, [QualityRule("charm", 1)])


def test_skips_stop_word_rule_for_unsupported_languages(spark):
    docs = documents(spark, [" ".join(generate_words(3, 180)[1::3])] * 3)
    docs = docs.selectExpr("doc_id", "text", "decode(doc_id, 0, 'fi', 1, 'de') AS lang")
    assert get_quality_results(docs, "kept", "n_stop_words") == [
        (True, None),
        (False, 0),
        (False, 0),
    ]
    assert get_quality_results(docs.drop("lang"), "kept") == [(False,)] * 3


def test_filter_preserves_columns_and_duplicates_without_shuffle_or_udfs(spark):
    valid_text = " ".join(generate_words(4, 40))
    docs = documents(
        spark, [valid_text, valid_text, None, valid_text], ids=[1, 1, 2, None]
    )
    docs = add_conflicting_columns(docs, "quality", "kept", "n_words")
    filtered_df = drop_low_quality(docs)
    assert filtered_df.collect() == docs.dropna(subset="text").collect()
    assert "Exchange" not in get_physical_plan(filtered_df)
    assert_no_python_or_cartesian_nodes(filtered_df)
    assert drop_low_quality(documents(spark, [])).isEmpty()


def test_sample_corpus_quality_matches_sql_and_labels(spark, medium_dir, corpus_sql):
    quality_df = queries.quality_verdicts(spark, medium_dir)
    rows = collect_sorted_rows(
        quality_df, "doc_id", *COUNT_COLUMNS, "base_failed", "kept"
    )
    assert [row[:-1] for row in rows] == corpus_sql(sql.BASE_QUALITY_COUNTS)
    assert not any(kept and failed for *_, failed, kept in rows)
    is_high_quality = dict(
        corpus_sql(f"SELECT doc_id, quality = 1 FROM '{medium_dir}/labels.parquet'")
    )
    assert all(
        kept
        for doc_id, *_, failed, kept in rows
        if is_high_quality.get(doc_id) and not failed
    )
    low_quality_kept = [
        kept for doc_id, *_, kept in rows if is_high_quality.get(doc_id) is False
    ]
    assert sum(low_quality_kept) < 0.05 * len(low_quality_kept)
