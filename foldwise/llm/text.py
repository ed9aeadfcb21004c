"""Text and array column expressions shared by several operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    split,
    translate,
    when,
)

# Split on ASCII whitespace only, so that word counts are consistent across engines.
WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def sanitize_utf8(text: Column | str) -> Column:
    """Make text safe to pass to Python: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(null_to_empty(text))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def split_words(text: Column | str) -> Column:
    """Split text into words, in order. Null yields an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Return the number of words as a long."""
    return size(split_words(text)).cast("long")


def has_word(text: Column | str) -> Column:
    """Return whether the text contains a non-whitespace character."""
    return null_to_empty(text).rlike(WORD_PATTERN)


def lines(text: Column | str) -> Column:
    """Split text on line feeds. Null yields a single empty line."""
    return split(null_to_empty(text), "\n")


def index_range(count: Column) -> Column:
    """Return the indices from 0 to ``count``, exclusive. Unlike ``sequence``, it never descends."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())
