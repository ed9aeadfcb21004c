"""Rule-based quality filtering: threshold rules compiled into a single Spark projection.

The metrics follow Rae et al., "Scaling Language Models" (2021). All of them are computed per row
with built-in functions, so there is no shuffle and no Python UDF.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    rtrim,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from foldwise.functions.columns import evaluate_once, let
from foldwise.llm.rows import unique_column_name
from foldwise.llm.text import has_word, index_range, lines, null_to_empty, split_words

REPEAT_WINDOW = 5
SYMBOL = r"[#*$%&|<>]"
BULLET_LINE = r"^\s*[-*•‣◦]\s"
ELLIPSES = ("...", "…")

# The most frequent function words of each language.
STOP_WORDS = {
    "en": "the of and to a in is that it for on was be with as this by are at from have not",
    "de": "der die und in den zu von das sich mit des für auf nicht ist dem im eine ein als",
    "fr": "de la le et les des en un du une est que pour dans qui sur au par pas avec",
    "es": "de la que el en los y se del las su un por con una no para es al lo",
}


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on a metric, applied to texts with at least ``from_words`` words."""

    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0

    def is_broken(self, metrics: Mapping[str, Column]) -> Column:
        """Return true if the rule applies and is violated. A null metric is never a violation."""
        value = metrics[self.measure]
        out_of_bounds = (value < lit(self.least)) | (value > lit(self.most))
        return out_of_bounds & (metrics["n_words"] >= self.from_words)


DEFAULT_RULES = (
    QualityRule("n_words", least=10),
    QualityRule("mean_word_length", least=2, most=15),
    QualityRule("symbols_per_word", most=0.25),
    QualityRule("stop_word_ratio", least=0.02, from_words=50),
    QualityRule("repeat_word_ratio", most=0.2),
    QualityRule("dup_line_ratio", most=0.5),
    QualityRule("bullet_line_ratio", most=0.9, from_words=50),
    QualityRule("ellipsis_line_ratio", most=0.5, from_words=50),
)


def _find_repeated_window_starts(tokens: Column, starts: Column) -> Column:
    """Return the sorted start positions of word n-grams that occur more than once."""

    def build_ngram(start: Column) -> Column:
        text = concat_ws(
            " ", *(tokens[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return struct(text.alias("text"), start.alias("start"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                *(get(sorted_ngrams, i + offset)["text"] for offset in (-1, 1))
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    return let(sort_array(transform(starts, build_ngram)), find_duplicate_starts)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by at least one window. ``starts`` must be sorted ascending."""
    increments = transform(
        starts, lambda start, i: F.least(start - get(starts, i - 1), lit(REPEAT_WINDOW))
    )
    return aggregate(increments, lit(0), lambda acc, count: acc + count)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words in repeated n-grams. A hash uniqueness check skips the sort for most texts."""

    def count_repeated(starts: Column) -> Column:
        hashes = transform(
            starts,
            lambda start: xxhash64(*(tokens[start + i] for i in range(REPEAT_WINDOW))),
        )
        all_distinct = size(array_distinct(hashes)) == size(starts)
        return when(all_distinct, 0).otherwise(
            let(_find_repeated_window_starts(tokens, starts), _count_covered_words)
        )

    return let(index_range(size(tokens) - (REPEAT_WINDOW - 1)), count_repeated)


def _compute_text_counts(
    text: Column, language: Column, stop_words: Mapping[str, str]
) -> Column:
    """Return a struct of raw counts, splitting the text into words and lines only once."""
    all_stop_words = " ".join(stop_words.values()).split()
    stop_word_variants = sorted({*all_stop_words, *map(str.capitalize, all_stop_words)})
    use_stop_words = language.isNull() | language.isin(*stop_words)

    def ends_with_ellipsis(line: Column) -> Column:
        return greatest(*(rtrim(line).endswith(suffix) for suffix in ELLIPSES))

    def count_if(items: Column, condition: Callable[[Column], Column]) -> Column:
        return size(F.filter(items, condition))

    def build_counts(tokens: Column, text_lines: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_stop_words": when(
                use_stop_words,
                count_if(tokens, lambda word: word.isin(stop_word_variants)),
            ),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_lines": size(text_lines),
            "n_dup_lines": size(text_lines) - size(array_distinct(text_lines)),
            "n_bullet_lines": count_if(
                text_lines, lambda line: line.rlike(BULLET_LINE)
            ),
            "n_ellipsis_lines": count_if(text_lines, ends_with_ellipsis),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    non_blank_lines = F.filter(lines(text), lambda line: has_word(line))
    return let(
        split_words(text),
        lambda tokens: let(
            non_blank_lines, lambda text_lines: build_counts(tokens, text_lines)
        ),
    )


def _compute_metrics(counts: Column) -> dict[str, Column]:
    ratios = {
        "mean_word_length": ("word_chars", "n_words"),
        "symbols_per_word": ("n_symbols", "n_words"),
        "stop_word_ratio": ("n_stop_words", "n_words"),
        "repeat_word_ratio": ("n_repeat_words", "n_words"),
        "dup_line_ratio": ("n_dup_lines", "n_lines"),
        "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
        "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
    }
    metrics = {
        name: counts[name]
        for numer, denom in ratios.values()
        for name in (denom, numer)
    }
    for name, (numer, denom) in ratios.items():
        metrics[name] = try_divide(counts[numer], counts[denom])
    return metrics


def judge_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Mapping[str, str] = STOP_WORDS,
    output: str = "quality",
) -> DataFrame:
    """Add a struct column ``output`` with all metrics for ``text``, ``failed_rules`` and ``kept``.

    Rows are evaluated independently, so duplicates get the same result. Null text is treated as
    empty: counts are 0 and ratios are null. Blank lines are ignored. Stop words are pooled across
    all configured languages; if a ``lang`` column holds any other language, the stop-word metrics
    are null. An existing ``output`` column is replaced, and all other columns pass through.
    """

    def evaluate_rules(counts: Column) -> Column:
        metrics = _compute_metrics(counts)
        unknown_metrics = {rule.measure for rule in rules} - set(metrics)
        if unknown_metrics:
            raise ValueError(f"no such measure: {', '.join(sorted(unknown_metrics))}")
        violations = [when(rule.is_broken(metrics), rule.measure) for rule in rules]
        failed_rules = array_compact(array(*violations).cast("array<string>"))
        return struct(
            *(value.alias(name) for name, value in metrics.items()),
            failed_rules.alias("failed_rules"),
            (size(failed_rules) == 0).alias("kept"),
        )

    language = col("lang") if "lang" in docs.columns else lit(None)
    counts = _compute_text_counts(
        null_to_empty("text"), language.cast("string"), stop_words
    )
    return docs.withColumn(output, evaluate_once(let(counts, evaluate_rules)))


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that pass every rule, preserving the input schema."""
    quality_col = unique_column_name(docs, "quality")
    return (
        judge_quality(docs, rules, output=quality_col)
        .filter(col(quality_col)["kept"])
        .drop(quality_col)
    )
