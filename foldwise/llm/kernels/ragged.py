"""Vectorized BPE token counting that merges all pre-tokens at once using ragged arrays."""

from heapq import heappop, heappush
from itertools import pairwise
from string import ascii_letters

import numpy as np
import pyarrow as pa

from foldwise.llm.kernels.batches import lengths_to_offsets
from foldwise.llm.kernels.chunks import PUNCTUATION, Chunks, to_code_points
from foldwise.llm.kernels.pairs import PairTable

SPACE_MARK = "▁"
# Single characters use their code point as symbol ID. IDs for multi-character pieces start here.
FIRST_PIECE_ID = 0x110000
# The vectorized path takes one iteration per merge, which is quadratic in sequence length. Rare
# longer sequences, such as a page of spaces, use a heap to apply the same merges in the same order.
MAX_VECTORIZED_LENGTH = 256

_NO_RANK = 2**30
_POSITION_BITS = 32


class TokenCounter:
    """Kernel that counts the BPE tokens in each text, given the ``scores`` of vocabulary pieces.

    Adjacent symbols merge if their concatenation is in the vocabulary. The highest score merges
    first, with ties broken left to right. Out-of-vocabulary characters fall back to one token per
    UTF-8 byte.
    """

    def __init__(self, scores: dict[str, float]):
        multi_char = [piece for piece in scores if len(piece) > 1]
        symbols = {char: ord(char) for piece in scores for char in piece}
        symbols |= {
            piece: symbol
            for symbol, piece in enumerate(multi_char, start=FIRST_PIECE_ID)
        }
        ranks = {
            score: rank
            for rank, score in enumerate(sorted({*scores.values()}, reverse=True))
        }
        self._merges = {
            (symbols[piece[:split]], symbols[piece[split:]]): (
                ranks[scores[piece]],
                symbols[piece],
            )
            for piece in multi_char
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        }
        self._pairs = PairTable(self._merges)
        merge_results = np.array([*self._merges.values(), (_NO_RANK, 0)], np.int32)
        self._ranks, self._merged = merge_results.T.copy()
        bigrams = {bigram for piece in multi_char for bigram in pairwise(piece)}
        self._neighbours = PairTable((ord(left), ord(right)) for left, right in bigrams)
        self._marks = "".join(
            {*PUNCTUATION} - {b for a, b in bigrams if a in ascii_letters}
        )
        self._is_piece = np.zeros(FIRST_PIECE_ID, bool)
        self._is_piece[[ord(piece) for piece in scores if len(piece) == 1]] = True

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks.take(self._pairs.find(left, right))

    def _survivors_in_lockstep(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the number of symbols in each sequence after merging.

        Each iteration merges the lowest-rank pair of every active sequence.
        """
        token_counts = lengths.copy()
        active_ids = np.arange(len(lengths))
        offsets = lengths_to_offsets(lengths)
        ranks = self._rank(symbols, np.roll(symbols, -1))
        while len(active_ids):
            ranks[offsets[1:] - 1] = _NO_RANK
            rank_position_keys = ranks.astype(np.int64) << _POSITION_BITS | np.arange(
                len(ranks)
            )
            min_keys = np.minimum.reduceat(rank_position_keys, offsets[:-1])
            can_merge = min_keys >> _POSITION_BITS < _NO_RANK
            left = min_keys[can_merge] & (2**_POSITION_BITS - 1)
            symbols[left] = self._merged.take(
                self._pairs.find(symbols[left], symbols[left + 1])
            )

            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[left + 1] = False
            relative_positions = left - offsets[:-1][can_merge]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            active_ids = active_ids[can_merge]
            lengths = lengths[can_merge] - 1
            token_counts[active_ids], offsets = lengths, lengths_to_offsets(lengths)

            merged_positions = offsets[:-1] + relative_positions
            for start in (merged_positions - 1, merged_positions):
                ranks[start] = self._rank(
                    symbols[start], symbols.take(start + 1, mode="clip")
                )
        return token_counts

    def _survivors_alone(self, sequence: list[int]) -> int:
        symbols = [None, *sequence, None]
        token_count = len(sequence)
        heap = []
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))

        def push_candidate(left: int) -> None:
            pair = symbols[left], symbols[next_pos[left]]
            if pair in self._merges:
                heappush(heap, (self._merges[pair][0], left, pair))

        for pos in range(1, len(sequence)):
            push_candidate(pos)
        while heap:
            _, left, pair = heappop(heap)
            right = next_pos[left]
            if (symbols[left], symbols[right]) == pair:
                symbols[left], symbols[right] = self._merges[pair][1], None
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                token_count -= 1
                push_candidate(prev_pos[left])
                push_candidate(left)
        return token_count

    def _chunk_counts(self, chunks: pa.Array) -> np.ndarray:
        code_points, offsets = to_code_points(chunks)
        symbols = np.where(code_points == ord(" "), ord(SPACE_MARK), code_points)
        # Split at character bigrams that occur in no piece, since no merge can cross them.
        is_start = (
            self._neighbours.find(np.roll(symbols, 1), symbols)
            == self._neighbours.missing
        )
        is_start[offsets[:-1]] = True
        starts = np.flatnonzero(is_start)
        lengths = np.diff(starts, append=len(symbols))

        counts = np.zeros(len(symbols), np.int32)
        unknown = np.flatnonzero(~self._is_piece.take(symbols))
        counts[unknown] = np.searchsorted(
            [0x80, 0x800, 0x10000], symbols[unknown], side="right"
        )
        is_short = lengths <= MAX_VECTORIZED_LENGTH
        short_symbols = symbols[np.repeat(is_short, lengths)]
        counts[starts[is_short]] += self._survivors_in_lockstep(
            short_symbols, lengths[is_short]
        )
        for start, length in zip(starts[~is_short], lengths[~is_short]):
            counts[start] += self._survivors_alone(
                symbols[start : start + length].tolist()
            )
        return np.add.reduceat(counts, offsets[:-1])

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        chunks = Chunks.of(texts, self._marks)
        counts = self._chunk_counts(chunks.distinct).take(chunks.which)
        return [pa.array(np.diff(lengths_to_offsets(counts)[chunks.bounds]))]
