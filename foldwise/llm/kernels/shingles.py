"""Shingle sets, bottom-k sketches and similarity matching within a tile of documents."""

from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from foldwise.llm.kernels.batches import HASH_MULTIPLIER, lengths_to_offsets


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the word count of each text."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    flat_tokens = tokens.flatten()
    is_word = pc.binary_length(flat_tokens).to_numpy() > 0
    encoded = flat_tokens.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    text_ids = pc.list_parent_indices(tokens).to_numpy()[is_word]
    return hashes[encoded.indices.to_numpy()[is_word]], np.bincount(
        text_ids, minlength=len(texts)
    )


def _hash_shingles(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every window of ``length`` consecutive words."""
    count = max(len(word_hashes) - length + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in range(length):
        hashes ^= word_hashes[offset : offset + count]
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes.view(np.int64)


def build_shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Return the distinct 64-bit shingle hashes of each text in ascending order."""
    word_hashes, word_counts = _hash_words(texts)
    shingle_hashes = _hash_shingles(word_hashes, length)
    sets = []
    for start, end in pairwise(lengths_to_offsets(word_counts).tolist()):
        if end - start < length:
            sets.append(_hash_shingles(word_hashes[start:end], max(end - start, 1)))
        else:
            hashes = np.sort(shingle_hashes[start : end - length + 1])
            sets.append(hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))])
    return sets


class TileShingleSets:
    """Shingle sets of one tile, dictionary-encoded so that membership tests are array lookups."""

    def __init__(self, sets: list[np.ndarray], sketch_size: int):
        self.sizes = np.array([len(hashes) for hashes in sets])
        encoded = pa.array(np.concatenate(sets)).dictionary_encode()
        padding_id = len(encoded.dictionary)
        self._sets = np.split(
            encoded.indices.to_numpy(), lengths_to_offsets(self.sizes)[1:-1]
        )
        self._sketches = np.full((len(sets), sketch_size), padding_id, np.int32)
        for sketch, shingle_ids in zip(self._sketches, self._sets):
            sketch[: len(shingle_ids)] = shingle_ids[:sketch_size]
        self._marks = np.zeros(padding_id + 1, np.int32)

    def _marks_at(self, probe_ids: np.ndarray, reference_ids: np.ndarray) -> np.ndarray:
        """Return the 1-based position of each probe ID in ``reference_ids``, or 0 if absent."""
        self._marks[reference_ids] = np.arange(1, len(reference_ids) + 1)
        positions = self._marks.take(probe_ids)
        self._marks[reference_ids] = 0
        return positions

    def union_sketch_misses(self, row: int, others: np.ndarray) -> np.ndarray:
        """Count the values in each pair's bottom-k union sketch that are not in both sets."""
        k = self._sketches.shape[1]
        row_rank = self._marks_at(self._sketches[others], self._sets[row][:k])
        is_shared = row_rank > 0
        union_rank = row_rank + np.arange(1, k + 1) - is_shared.cumsum(axis=1)
        union_size = np.minimum(
            self.sizes[row] + self.sizes[others] - is_shared.sum(axis=1), k
        )
        return union_size - (is_shared & (union_rank <= k)).sum(axis=1)

    def intersections(self, row: int, others: np.ndarray) -> np.ndarray:
        """Return the exact number of shingles that ``row`` shares with each of ``others``."""
        shingle_ids = np.concatenate([self._sets[other] for other in others.tolist()])
        is_shared = self._marks_at(shingle_ids, self._sets[row]) > 0
        return np.add.reduceat(
            is_shared, lengths_to_offsets(self.sizes[others])[:-1], dtype=np.int64
        )


@dataclass(frozen=True)
class Matcher:
    """Builds MinHash sketches and links near-duplicate texts.

    ``max_misses`` is the maximum number of unshared values allowed in a pair's union sketch.
    """

    shingle_words: int
    threshold: Fraction
    sketch_size: int
    max_misses: int

    @property
    def excess(self) -> Fraction:
        """Ratio of symmetric difference size to intersection size at the Jaccard threshold."""
        return 1 / self.threshold - 1

    def sets(self, texts: pa.Array) -> list[pa.Array]:
        """Return the full shingle set of each text."""
        return [
            pa.array(
                build_shingle_sets(texts, self.shingle_words), pa.list_(pa.int64())
            )
        ]

    def sketch(self, texts: pa.Array) -> list[pa.Array]:
        """Return the distinct shingle count and bottom-k sketch of each text."""
        sets = build_shingle_sets(texts, self.shingle_words)
        sketches = [hashes[: self.sketch_size] for hashes in sets]
        return [
            pa.array(map(len, sets), pa.int64()),
            pa.array(sketches, pa.list_(pa.int64())),
        ]

    def _reaches(self, numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return (
            numerator * self.threshold.denominator
            >= denominator * self.threshold.numerator
        )

    def _similar(
        self, sets: TileShingleSets, row: int, others: np.ndarray
    ) -> np.ndarray:
        """Filter ``others`` by set size, then sketch estimate, then exact Jaccard similarity."""
        row_size = sets.sizes[row]
        sizes = sets.sizes[others]
        others = others[
            self._reaches(np.minimum(row_size, sizes), np.maximum(row_size, sizes))
        ]
        others = others[sets.union_sketch_misses(row, others) <= self.max_misses]
        if not len(others):
            return others
        n_shared = sets.intersections(row, others)
        return others[self._reaches(n_shared, row_size + sets.sizes[others] - n_shared)]

    def link(self, tile: pa.Table) -> pa.Table:
        """Merge the ``component`` labels of similar rows and return one edge per replaced label.

        Rows are compared if they share a ``listed`` value and are not yet connected. A tile holds
        one or two blocks. With two blocks, only cross-block pairs are compared.
        """
        tile = tile.sort_by("is_second")
        first_block_size = len(tile) - pc.sum(tile["is_second"]).as_py()
        texts = tile["text"].combine_chunks()
        sets = TileShingleSets(
            build_shingle_sets(texts, self.shingle_words), self.sketch_size
        )
        indexed_values = tile["listed"].to_pylist()
        rows_by_value = defaultdict(list)
        for row, values in enumerate(indexed_values):
            for value in values:
                rows_by_value[value].append(row)
        postings = {value: np.array(rows) for value, rows in rows_by_value.items()}

        old_labels = tile["component"].to_numpy()
        labels = old_labels.copy()
        for row in range(first_block_size):
            is_candidate = labels != labels[row]
            is_candidate[
                : first_block_size if first_block_size < len(tile) else row
            ] = False
            if is_candidate.any():
                overlaps = np.zeros(len(tile), bool)
                overlaps[
                    np.concatenate([postings[value] for value in indexed_values[row]])
                ] = True
                matches = self._similar(
                    sets, row, np.flatnonzero(is_candidate & overlaps)
                )
                labels_to_merge = np.append(labels[matches], labels[row])
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        edges = np.unique(
            np.stack([old_labels, labels])[:, old_labels != labels], axis=1
        )
        return pa.table({"node": edges[0], "component": edges[1]})
