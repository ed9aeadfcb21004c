"""BPE merging using an inverted index from each symbol pair to its positions."""

from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np

from foldwise.llm.kernels.pairs import PairTable

# Sentinel placed between pre-tokens and at both ends of the sequence. It is never merged.
BOUNDARY = -1
TOMBSTONE = -2


@dataclass(frozen=True)
class Merges:
    """``left, right, merged`` rules in rank order. Each symbol is produced before it is used."""

    steps: list[tuple[int, int, int]]
    ranks: PairTable


class _PairPositionIndex:
    """Maps each merge rank to its pair's positions at insertion time. Entries may be stale."""

    def __init__(self, ranks: PairTable):
        self._ranks = ranks
        self._rank_type = np.min_scalar_type(ranks.missing)
        self._places: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []

    def file(self, positions: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
        """Index each position by its pair's merge rank, skipping pairs that have no rank."""
        ranks = self._ranks.find(left, right).astype(self._rank_type)
        order = ranks.argsort(kind="stable")
        ranks, positions = ranks[order], positions[order]
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank in self._places:
                self._places[rank].append(positions[start:end])
            elif rank != self._ranks.missing:
                self._places[rank] = [positions[start:end]]
                heappush(self.active_ranks, rank)

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest active rank and its positions."""
        rank = heappop(self.active_ranks)
        return rank, np.concatenate(self._places.pop(rank))


def _drop_overlaps(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other position in each run of identical symbols, starting from the left."""
    positions = np.unique(positions)
    indices = np.arange(len(positions))
    continues_run = np.append(False, next_pos[positions[:-1]] == positions[1:])
    run_starts = np.maximum.accumulate(np.where(continues_run, 0, indices))
    return positions[(indices - run_starts) % 2 == 0]


def merge_in_place(symbols: np.ndarray, merges: Merges) -> None:
    """Apply all merges in place between ``BOUNDARY`` sentinels.

    Each merge writes the merged symbol to the left position and ``TOMBSTONE`` to the right. The
    symbols form a doubly linked list. Only ranks that occur are visited, in ascending order, and
    each is applied at all its positions at once. New pairs formed with neighbouring symbols are
    then indexed, and stale entries are skipped when popped.
    """
    positions = np.arange(len(symbols), dtype=np.int32)
    prev_pos, next_pos = positions - 1, positions + 1
    index = _PairPositionIndex(merges.ranks)
    index.file(positions, symbols, np.roll(symbols, -1))
    while index.active_ranks:
        rank, positions = index.pop()
        left, right, merged = merges.steps[rank]
        is_current = (symbols.take(positions) == left) & (
            symbols.take(next_pos.take(positions)) == right
        )
        positions = positions[is_current]
        if not len(positions):
            continue
        if left == right:
            positions = _drop_overlaps(positions, next_pos)
        right_positions = next_pos.take(positions)
        successors = next_pos.take(right_positions)
        symbols[positions], symbols[right_positions] = merged, TOMBSTONE
        next_pos[positions], prev_pos[successors] = successors, positions
        affected = np.concatenate((prev_pos.take(positions), positions))
        index.file(
            affected, symbols.take(affected), symbols.take(next_pos.take(affected))
        )
