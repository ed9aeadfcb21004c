"""Line deduplication, against one pass with a set. All text is made up for the tests."""

import random

import pytest

from foldwise.llm import queries
from foldwise.llm.line_dedup import dedup_lines, drop_repeated_lines
from foldwise.llm.text import WHITESPACE_CHARS
from tests.llm.support import EDGE_CASE_TEXTS, documents, add_conflicting_columns
from tests.support import collect_sorted_rows


def reference_deduplicate(texts, width=3):
    seen = set()
    for text in texts:
        lines = (text or "").split("\n")
        nonblank_indices = [
            i for i, line in enumerate(lines) if line.strip(WHITESPACE_CHARS)
        ]
        removed_indices = set()
        for start in range(len(nonblank_indices) - width + 1):
            window = tuple(
                lines[i].strip(WHITESPACE_CHARS)
                for i in nonblank_indices[start : start + width]
            )
            if window in seen:
                removed_indices.update(nonblank_indices[start : start + width])
            seen.add(window)
        for index, next_index in zip(nonblank_indices, nonblank_indices[1:]):
            if index in removed_indices and next_index in removed_indices:
                removed_indices.update(range(index, next_index))
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        yield (deduped_text if removed_indices else text), len(removed_indices)


def collect_results(docs, *columns, **options):
    rows = collect_sorted_rows(
        dedup_lines(docs, **options).select("doc_id", "deduped.*"), "doc_id", *columns
    )
    return [row[1:] for row in rows]


@pytest.mark.parametrize("width", [1, 3])
def test_dedup_matches_reference(spark, width):
    rng = random.Random(width)
    lines = ["a", "b", "c", "d", "e", " a\r", "", " ", "ab", "A"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 14))) for _ in range(120)]
    long_text = "\n".join(map(str, range(20_000)))
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        f"new\n{long_text}\nend",
        *["x\ny\nz"] * 60,
    ]
    actual = collect_results(
        documents(spark, texts), "text", "n_removed_lines", width=width
    )
    assert actual == [*reference_deduplicate(texts, width)]


def test_overlapping_and_adjacent_windows_merge_into_spans(spark):
    texts = ["a\nb\nc\nd", "x\ny\nz", "own\na\nb\n\nc\nd\nx\ny\nz\n\nmine\nb\nc\nd"]
    *_, (text, spans) = collect_results(
        documents(spark, texts), "text", "removed_spans"
    )
    assert (text, [*map(tuple, spans)]) == ("own\n\nmine", [(1, 8), (11, 13)])


def test_windows_with_different_line_breaks_are_not_duplicates(spark):
    texts = ["ab\nc\nd", "a\nbc\nd"]
    assert collect_results(documents(spark, texts), "text") == [*zip(texts)]


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    texts = ["a\nb\nc\nlast", "a\nb\nc", "a\nb\nc", "a\nb\nc", None, ""]
    docs = documents(spark, texts, ids=[None, 5, 5, 6, 7, 7])
    docs = add_conflicting_columns(docs, "deduped", "document", "firsts")
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.columns == docs.columns
    expected = [(None, "last"), (5, "a\nb\nc"), (5, "a\nb\nc"), (7, None), (7, "")]
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "deduped") == [
        (*row, "deduped") for row in expected
    ]
    assert drop_repeated_lines(documents(spark, [])).isEmpty()


def test_sample_corpus_dedup_matches_reference(spark, medium_dir, corpus_sql):
    texts = [text for _, text in corpus_sql("SELECT doc_id, text FROM documents")]
    result = queries.deduplicated_texts(spark, medium_dir)
    rows = collect_sorted_rows(result, "doc_id", "text", "n_removed_lines")
    assert [row[1:] for row in rows] == [*reference_deduplicate(texts)]
