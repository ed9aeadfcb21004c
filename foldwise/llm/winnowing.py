"""Document fingerprinting by winnowing, using only built-in functions.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting"
(2003). Every token k-gram is hashed, and the minimum of each window of w consecutive hashes is
selected with its position, taking the rightmost on ties. Two texts that share w + k - 1 consecutive
tokens are guaranteed to share a selected hash, and overlaps shorter than k tokens do not match.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_union,
    coalesce,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from foldwise.functions.columns import evaluate_once, let, named_struct
from foldwise.llm.text import index_range, null_to_empty

# Scripts written without spaces: Thai, Lao, Chinese and Japanese.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u2E80-\u9FFF"
TOKEN_PATTERN = (
    rf"[^\x20\x09-\x0D{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"
)
# Polynomial k-gram hash parameters. A residue times the base does not overflow a long.
HASH_BITS = 50
MODULUS = 2**HASH_BITS - 27
BASE = 4093
# Sentinels that sort before and after all valid positions.
_SENTINEL_POSITIONS = (-1, 2**31 - 1)


def _update_rolling_hash(hashed: Column, token: Column) -> Column:
    return (hashed * lit(BASE).cast("long") + token) % MODULUS


def _fingerprint_entry(position: Column, hashed: Column) -> Column:
    return named_struct(position=position, hash=hashed)


def _tail(items: Column, offset: int) -> Column:
    return F.slice(items, offset + 1, size(items))


@dataclass(frozen=True)
class Winnower:
    """Computes fingerprints from k-grams of ``gram`` tokens and windows of ``window`` hashes.

    Tokens are lowercased words, or single characters in scripts written without spaces.
    """

    gram: int = 5
    window: int = 4

    def __post_init__(self):
        if min(self.gram, self.window) < 1:
            raise ValueError("gram and window must be positive")

    @property
    def guarantee(self) -> int:
        """The minimum match length, in tokens, that is guaranteed to be detected."""
        return self.gram + self.window - 1

    def _gram_hashes(self, tokens: Column) -> Column:
        """Compute the Karp-Rabin hash of each k-gram from an array of token hashes."""

        def hash_kgram(start: Column) -> Column:
            hashed = tokens[start]
            for offset in range(1, self.gram):
                hashed = _update_rolling_hash(hashed, tokens[start + offset])
            return hashed

        full_text_hash = array(
            aggregate(tokens, lit(0).cast("long"), _update_rolling_hash)
        )
        kgram_hashes = transform(
            index_range(size(tokens) - (self.gram - 1)), hash_kgram
        )
        return when(size(tokens).between(1, self.gram - 1), full_text_hash).otherwise(
            kgram_hashes
        )

    def _winnow(self, hashes: Column) -> Column:
        """Select the rightmost minimum of each window by doubling the span each index covers."""

        def argmin(left: Column, right: Column) -> Column:
            return when(get(hashes, right) <= hashes[left], right).otherwise(left)

        def extend_span(min_indices: Column, offset: int) -> Column:
            return let(
                min_indices,
                lambda indices: zip_with(indices, _tail(indices, offset), argmin),
            )

        min_indices, span = index_range(size(hashes)), 1
        while span < self.window:
            step = min(span, self.window - span)
            min_indices, span = extend_span(min_indices, step), span + step
        num_windows = greatest(size(hashes) - (self.window - 1), lit(1))
        selected_indices = array_distinct(F.slice(min_indices, 1, num_windows))
        return transform(selected_indices, lambda i: _fingerprint_entry(i, hashes[i]))

    def fingerprint(self, text: Column | str) -> Column:
        """Return the selected ``position, hash`` pairs, ordered by zero-based token position.

        A text shorter than ``gram`` tokens is treated as one k-gram, and fewer than ``window``
        hashes as one window. Null or blank text has an empty fingerprint.
        """
        tokens = regexp_extract_all(lower(null_to_empty(text)), lit(TOKEN_PATTERN), 0)
        token_hashes = transform(
            tokens, lambda token: shiftrightunsigned(xxhash64(token), 64 - HASH_BITS)
        )
        return let(let(token_hashes, self._gram_hashes), self._winnow)


def add_fingerprints(
    docs: DataFrame,
    winnower: Winnower = Winnower(),
    text: str = "text",
    output: str = "fingerprint",
) -> DataFrame:
    """Add an ``output`` column with the fingerprint of the ``text`` column, without a shuffle.

    Identical texts get identical fingerprints, and other columns pass through.
    """
    return docs.withColumn(output, evaluate_once(winnower.fingerprint(text)))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1.0 if both are empty."""
    intersection_size = size(array_intersect(left["hash"], right["hash"]))
    union_size = size(array_union(left["hash"], right["hash"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def shared_fingerprint_entries(left: Column, right: Column) -> Column:
    """Return the entries of ``left`` whose hash is also in ``right``, to locate shared passages.

    A lookup per entry would take quadratic time. Instead, the entries are sorted by hash along with
    two sentinels per shared hash, and the entries between each sentinel pair are selected.
    """

    def build_sort_key(hashed: Column, position: Column) -> Column:
        return named_struct(hash=hashed, position=position)

    def build_sentinels(hashed: Column) -> Column:
        return array(
            *(build_sort_key(hashed, lit(position)) for position in _SENTINEL_POSITIONS)
        )

    def select_between_sentinels(sorted_entries: Column) -> Column:
        def find_indices(position: int) -> Column:
            indices = index_range(size(sorted_entries))
            return F.filter(
                indices, lambda i: sorted_entries[i]["position"] == position
            )

        ranges = zip_with(
            *map(find_indices, _SENTINEL_POSITIONS),
            lambda low, high: sequence(low + 1, high - 1),
        )
        return transform(
            flatten(ranges),
            lambda i: _fingerprint_entry(
                sorted_entries[i]["position"], sorted_entries[i]["hash"]
            ),
        )

    entries = transform(
        left, lambda entry: build_sort_key(entry["hash"], entry["position"])
    )
    sentinels = flatten(
        transform(array_intersect(left["hash"], right["hash"]), build_sentinels)
    )
    return sort_array(
        let(sort_array(concat(entries, sentinels)), select_between_sentinels)
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated ``position:hash`` pairs with hexadecimal hashes."""
    pairs = transform(
        fingerprint,
        lambda entry: concat(
            entry["position"].cast("string"), lit(":"), F.hex(entry["hash"])
        ),
    )
    return concat_ws(" ", pairs)
