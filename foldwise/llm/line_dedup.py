"""Deduplicate passages using sliding windows of consecutive lines.

Each window is hashed, and an aggregation finds its first occurrence in the corpus. First
occurrences are joined back to their documents, and all other windows are duplicates. There is no
self-join on occurrences, so even a window shared by a third of all documents costs one row per task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from foldwise.functions.columns import evaluate_once, let
from foldwise.llm.grouping import aggregate_by_key
from foldwise.llm.rows import document_key, unique_column_name, row_to_struct, hash128
from foldwise.llm.text import WHITESPACE_CHARS, has_word, index_range, lines

WINDOW_LINES = 3


def _non_blank_line_numbers(all_lines: Column) -> Column:
    """Return the indices of lines that contain at least one word."""
    return F.filter(index_range(size(all_lines)), lambda i: has_word(all_lines[i]))


def _hash_windows(text: Column, width: int) -> Column:
    def compute_hashes(non_blank: Column) -> Column:
        starts = index_range(size(non_blank) - (width - 1))
        return transform(
            starts, lambda pos: hash128(*(non_blank[pos + i] for i in range(width)))
        )

    trimmed = transform(lines(text), lambda line: btrim(line, lit(WHITESPACE_CHARS)))
    return let(array_remove(trimmed, ""), compute_hashes)


def _find_first_occurrences(docs: DataFrame, width: int) -> DataFrame:
    """Return the start indices of first-occurrence windows for each document that has any."""
    windows = docs.select(document_key(docs), "text").select(
        "document", posexplode(_hash_windows(col("text"), width)).alias("start", "hash")
    )
    sort_key = struct(
        col("document.doc_id").isNull().alias("lacks_id"), "document", "start"
    )
    earliest = windows.groupBy("hash.high", "hash.low").agg(
        F.min(sort_key).alias("first")
    )
    return aggregate_by_key(
        earliest.select("first.*"), "document", firsts=collect_list("start")
    )


def _merge_spans(duplicate_starts: Column, line_numbers: Column, width: int) -> Column:
    """Merge overlapping or adjacent windows into spans. ``duplicate_starts`` must be ascending."""

    def has_gap(start: Column, other_index: Column) -> Column:
        return coalesce(
            F.abs(start - get(duplicate_starts, other_index)) > width, lit(True)
        )

    return zip_with(
        F.filter(duplicate_starts, lambda start, i: has_gap(start, i - 1)),
        F.filter(duplicate_starts, lambda start, i: has_gap(start, i + 1)),
        lambda first, last: struct(
            line_numbers[first].alias("first_line"),
            line_numbers[last + (width - 1)].alias("last_line"),
        ),
    )


def _remove_duplicate_spans(text: Column, first_starts: Column, width: int) -> Column:
    def find_duplicate_spans(line_numbers: Column) -> Column:
        duplicates = array_except(
            index_range(size(line_numbers) - (width - 1)), first_starts
        )
        return let(duplicates, lambda starts: _merge_spans(starts, line_numbers, width))

    def remove_spans(all_lines: Column, spans: Column) -> Column:
        removed_indices = flatten(
            transform(
                spans, lambda span: sequence(span["first_line"], span["last_line"])
            )
        )
        retained_indices = array_except(index_range(size(all_lines)), removed_indices)
        deduped_text = array_join(
            transform(retained_indices, lambda i: all_lines[i]), "\n"
        )
        return struct(
            when(size(spans) > 0, deduped_text).otherwise(text).alias("text"),
            size(all_lines).cast("long").alias("n_lines"),
            size(removed_indices).cast("long").alias("n_removed_lines"),
            spans.alias("removed_spans"),
        )

    def deduplicate(all_lines: Column) -> Column:
        spans = let(_non_blank_line_numbers(all_lines), find_duplicate_spans)
        return let(spans, lambda merged: remove_spans(all_lines, merged))

    return let(lines(text), deduplicate)


def dedup_lines(
    docs: DataFrame, width: int = WINDOW_LINES, output: str = "deduped"
) -> DataFrame:
    """Deduplicate line windows and store the result in the struct column ``output``.

    The struct has the fields ``text, n_lines, n_removed_lines, removed_spans``.

    A window is ``width`` consecutive lines, compared after trimming whitespace. Blank lines are
    skipped, and are removed only when inside a removed span. A line is removed if it belongs to a
    window that occurs earlier, either in a document with a smaller ``doc_id`` or in the same
    document. Each distinct line is therefore retained at least once. Spans are inclusive ranges of
    0-based line numbers in the original text.

    Null texts and texts shorter than one window are unchanged. Null IDs sort last, and different
    texts with the same ID are ordered by hash. Rows with the same ID and text are treated as one
    document and get the same result. An existing ``output`` column is replaced, and all other
    columns are preserved.
    """
    if width < 1:
        raise ValueError("a window needs at least one line")
    rows = docs.select(
        document_key(docs), row_to_struct(docs.drop(output)).alias("row")
    )
    result = _remove_duplicate_spans(
        col("row.text"), coalesce("firsts", array()), width
    )
    joined = rows.join(_find_first_occurrences(docs, width), "document", "left")
    deduped = joined.select("row", evaluate_once(result).alias("result"))
    return deduped.select("row.*", col("result").alias(output))


def drop_repeated_lines(docs: DataFrame, width: int = WINDOW_LINES) -> DataFrame:
    """Remove duplicate passages from ``text`` and drop rows that lose all their words."""
    temp_col = unique_column_name(docs, "deduped")
    text = col(temp_col)["text"]
    n_removed = col(temp_col)["n_removed_lines"]
    retained = dedup_lines(docs, width, temp_col).filter(
        (n_removed == 0) | has_word(text)
    )
    return retained.withColumn("text", text).drop(temp_col)
