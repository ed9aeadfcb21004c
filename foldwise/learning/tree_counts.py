"""NumPy kernels for training decision trees from histograms of binned rows.

Each row has one ``code`` per feature, which identifies its bin for every tree in a grid. For a
given tree, it also has a ``kind``: its label, plus 2 if it is held out. Nodes are indexed per level.

This module is pickled by value and shipped with the tasks, so executors don't need the package
installed. It must therefore not import anything else from the package.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A block stores each row as its bin codes followed by ``2 * fold + label``.
BLOCK_SCHEMA = "size INT, codes BINARY"
CELL_COUNTS_SCHEMA = "tree INT, cell BIGINT, count BIGINT"
NODE_BLOCK_SCHEMA = f"tree INT, depth INT, node INT, task INT, {BLOCK_SCHEMA}"
# A node is a leaf when ``appears <= max_depth < opens``. ``depth`` and ``node`` are only set for
# the root of a subtree.
NODES_SCHEMA = (
    "tree INT, depth INT, node INT, appears INT, opens INT, "
    "score DOUBLE, negatives BIGINT, positives BIGINT"
)
KINDS = 4
NEVER = 2**31 - 1

# Batch sizes that keep the working arrays in the CPU cache.
_ROWS_PER_BATCH = 8_192
_NODES_PER_BATCH = 1_024


def _entropy(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    probs = np.array([zeros, ones]) / (zeros + ones)
    return -(probs * (np.log(probs + (probs == 0)) / np.log(2))).sum(axis=0)


def _gini(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return 1 - (zeros / (zeros + ones)) ** 2 - (ones / (zeros + ones)) ** 2


IMPURITIES = {"entropy": _entropy, "gini": _gini}


@dataclass(frozen=True)
class BinEncoding:
    """Assigns consecutive codes, feature by feature, to the bins defined by sorted ``edges``."""

    edges: Sequence[np.ndarray]
    dtype: np.dtype

    def pack(self, binned: np.ndarray) -> dict:
        """Compress binned rows into a ``BLOCK_SCHEMA`` record."""
        return {
            "size": len(binned),
            "codes": pa.compress(binned.tobytes(), "zstd", asbytes=True),
        }

    def unpack(self, blocks: pa.Table | pa.RecordBatch) -> Iterator[np.ndarray]:
        """Decompress each block into an array of binned rows."""
        num_cols = len(self.edges) + 1
        for size, codes in zip(blocks["size"].to_pylist(), blocks["codes"]):
            buffer = pa.decompress(
                codes.as_buffer(), size * num_cols * self.dtype.itemsize, "zstd"
            )
            yield np.frombuffer(buffer, self.dtype).reshape(size, num_cols)

    def blocks(
        self, batches: Iterable[pa.RecordBatch], size: int
    ) -> Iterator[pa.RecordBatch]:
        """Bin rows of ``features`` and ``tag`` and pack them into blocks of about ``size`` rows."""
        offsets = np.cumsum([0, *(len(edges) + 1 for edges in self.edges)])
        pending = []
        for batch in filter(len, batches):
            values = batch["features"].flatten().to_numpy().reshape(len(batch), -1)
            codes = map(np.add, map(np.searchsorted, self.edges, values.T), offsets)
            pending.append(np.column_stack([*codes, batch["tag"]]).astype(self.dtype))
            if sum(map(len, pending)) >= size:
                yield _to_single_row_batch(**self.pack(np.concatenate(pending)))
                pending = []
        if pending:
            yield _to_single_row_batch(**self.pack(np.concatenate(pending)))


def _to_single_row_batch(codes: bytes, **int_fields: int) -> pa.RecordBatch:
    columns = {name: np.array([value], np.int32) for name, value in int_fields.items()}
    return pa.record_batch(columns | {"codes": [codes]})


def _count_codes(
    binned: np.ndarray, rows: np.ndarray, groups: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Build a histogram of codes per group of ``rows``. Nearby rows should have nearby groups."""
    counts = np.zeros(shape[0] * shape[1], np.int32)
    for start in range(0, len(rows), _ROWS_PER_BATCH):
        batch = slice(start, start + _ROWS_PER_BATCH)
        offsets = groups[batch] * shape[1]
        min_offset = offsets.min()
        cells = (
            binned.take(rows[batch], axis=0)[:, :-1] + (offsets - min_offset)[:, None]
        )
        batch_counts = np.bincount(cells.ravel())
        counts[min_offset : min_offset + len(batch_counts)] += batch_counts
    return counts.reshape(shape)


@dataclass
class Tree:
    """The training state of a decision tree fitted to all folds but one.

    ``bin_ends`` lists the codes that are candidate split thresholds. For each level, ``counts``
    holds each node's row counts by kind, and ``cuts`` holds the highest code that goes left, or -1
    if the node is not split. Each level lists all left children first, then all right children.
    """

    fold: int
    impurity: str
    max_depth: int
    feature_of: np.ndarray
    bin_ends: np.ndarray
    counts: list[np.ndarray] = field(default_factory=list)
    cuts: list[np.ndarray] = field(default_factory=list)

    def _kinds(self, binned: np.ndarray) -> np.ndarray:
        return (binned[:, -1] & 1) + np.uint8(2) * (binned[:, -1] >> 1 == self.fold)

    def _descend(
        self,
        binned: np.ndarray,
        rows: np.ndarray,
        nodes: np.ndarray,
        splits: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows that reach the next level and their child nodes, both sorted by node."""
        is_split = splits >= 0
        codes = binned.take(
            rows * binned.shape[1] + self.feature_of[splits].take(nodes)
        )
        is_active = is_split.take(nodes)
        goes_right = codes > splits.take(nodes)
        left = np.flatnonzero(is_active & ~goes_right)
        order = np.concatenate([left, np.flatnonzero(is_active & goes_right)])
        children = (is_split.cumsum() - 1).take(nodes.take(order))
        children[len(left) :] += is_split.sum()
        return rows.take(order), children

    def levels(self, binned: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices and their nodes at the root, then after each level of ``cuts``."""
        assignments = np.arange(len(binned)), np.zeros(len(binned), np.intp)
        yield assignments
        for splits in self.cuts:
            yield (assignments := self._descend(binned, *assignments, splits))

    def next_shape(self) -> tuple[int, int]:
        """Return the next level's histogram shape: a row per node and kind, a column per code."""
        num_nodes = 2 * np.count_nonzero(self.cuts[-1] >= 0) if self.cuts else 1
        return num_nodes * KINDS, len(self.feature_of)

    def count_next(self, binned: np.ndarray) -> np.ndarray:
        """Compute one block's partial histogram for the next level."""
        *_, (rows, nodes) = self.levels(binned)
        groups = nodes * KINDS + self._kinds(binned).take(rows)
        return _count_codes(binned, rows, groups, self.next_shape())

    def _best_cuts(self, hist: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Find each node's best split from its per-label histograms, or -1 if no gain exceeds 0."""
        impurity = IMPURITIES[self.impurity]
        nonempty = np.flatnonzero((hist[:, 0] | hist[:, 1]) != 0)
        nodes, bins = np.divmod(nonempty, hist.shape[2])
        nonempty += nodes * hist.shape[2]
        # Each feature's bins sum to the node's total, which gives its offset in the cumulative sum.
        features = self.feature_of[self.bin_ends].take(bins)
        offsets = (totals.cumsum(axis=0) - totals) * (self.feature_of[-1] + 1)
        valid = np.flatnonzero(
            (features[1:] == features[:-1]) & (nodes[1:] == nodes[:-1])
        )
        nodes = nodes.take(valid)
        bins = bins.take(valid)
        features = features.take(valid)
        left, right = [], []
        for label in (0, 1):
            cumulative = (
                hist.take(nonempty + label * hist.shape[2]).cumsum().take(valid)
            )
            total = totals[:, label].take(nodes)
            left.append(cumulative - offsets[:, label].take(nodes) - features * total)
            right.append(total - left[label])
        gains = impurity(*totals.T).take(nodes)
        size = totals.sum(axis=1).take(nodes)
        for zeros, ones in (left, right):
            gains -= (zeros + ones) / size * impurity(zeros, ones)
        max_gains = np.zeros(len(hist))
        splits = np.full(len(hist), -1)
        np.maximum.at(max_gains, nodes, gains)
        best = np.flatnonzero((gains == max_gains.take(nodes)) & (gains > 0))
        split_nodes, first_indices = np.unique(nodes[best], return_index=True)
        splits[split_nodes] = self.bin_ends[bins[best[first_indices]]]
        return splits

    def cut_next(self, cell_counts: np.ndarray, max_rows: int) -> np.ndarray:
        """Split next-level nodes with over ``max_rows`` rows; return the other splittable nodes."""
        cell_counts = cell_counts.reshape(-1, KINDS, len(self.feature_of))
        counts = cell_counts[..., self.feature_of == 0].sum(axis=2)
        hist = np.diff(cell_counts[:, :2].cumsum(axis=2)[..., self.bin_ends], prepend=0)
        can_split = counts[:, :2].all(axis=1) & (len(self.cuts) < self.max_depth)
        is_large = counts.sum(axis=1) > max_rows
        self.counts.append(counts)
        self.cuts.append(
            np.where(can_split & is_large, self._best_cuts(hist, counts[:, :2]), -1)
        )
        return np.flatnonzero(can_split & ~is_large)

    def branch(self, binned: np.ndarray, depth: int) -> "Tree":
        """Grow the full subtree of a node at ``depth`` from all of that node's rows."""
        num_bins = len(self.bin_ends)
        kinds = self._kinds(binned)
        code_to_bin = np.searchsorted(
            self.bin_ends, np.arange(len(self.feature_of))
        ).astype(binned.dtype)
        batches = np.split(binned, range(_ROWS_PER_BATCH, len(binned), _ROWS_PER_BATCH))
        binned = np.concatenate(
            [code_to_bin.take(batch, mode="clip") for batch in batches]
        )
        tree_bins = {
            "feature_of": self.feature_of[self.bin_ends],
            "bin_ends": np.arange(num_bins),
        }
        subtree = replace(self, counts=[], cuts=[], **tree_bins)
        parent_hist = None
        for rows, nodes in subtree.levels(binned):
            row_kinds = kinds.take(rows)
            size = subtree.next_shape()[0]
            counts = np.bincount(nodes * KINDS + row_kinds, minlength=size).reshape(
                -1, KINDS
            )
            # Histogram subtraction: count the smaller child and derive its sibling from the parent.
            num_pairs = max(1, len(counts) // 2)
            smaller_child = (
                counts[:, :2].sum(axis=1).reshape(-1, num_pairs).argmin(axis=0)
            )
            is_counted = np.append(smaller_child == 0, smaller_child == 1)
            selected = np.flatnonzero(is_counted.take(nodes) & (row_kinds < 2))
            groups = 2 * (is_counted.cumsum() - 1).take(
                nodes.take(selected)
            ) + row_kinds.take(selected)
            child_hist = _count_codes(
                binned, rows.take(selected), groups, (2 * num_pairs, num_bins)
            )
            hist = np.empty((2 * num_pairs, 2, num_bins), np.int32)
            counted = np.flatnonzero(is_counted)
            hist[counted] = child_hist = child_hist.reshape(num_pairs, 2, num_bins)
            if parent_hist is not None:
                hist[counted - num_pairs] = (
                    parent_hist[counted % num_pairs] - child_hist
                )
            splits = np.full(len(counts), -1)
            if depth + len(subtree.cuts) < self.max_depth:
                impure_nodes = np.flatnonzero(counts[:, :2].all(axis=1))
                for start in range(0, len(impure_nodes), _NODES_PER_BATCH):
                    batch = impure_nodes[start : start + _NODES_PER_BATCH]
                    splits[batch] = subtree._best_cuts(hist[batch], counts[batch, :2])
            subtree.counts.append(counts)
            subtree.cuts.append(splits)
            if not len(parent_hist := hist[np.flatnonzero(splits >= 0)]):
                break
        return subtree

    def leaves(self, depth: int = 0, grafts: Iterable[Sequence[int]] = ()) -> pa.Table:
        """Return the root, at ``depth``, and the leaves with held-out rows for any depth limit.

        As in MLlib, a subtree whose leaves all predict the same label is pruned to one leaf. A
        node's ``opens`` is therefore the minimum depth at which two siblings below it predict
        different labels. ``grafts`` holds ``depth, node, opens`` for subtrees grown separately.
        """
        opens = [np.full(len(counts), NEVER, np.int32) for counts in self.counts]
        for level, node, open_depth in grafts:
            opens[level][node] = open_depth
        for level in reversed(range(1, len(opens))):
            left, right = self.counts[level][:, :2].argmax(axis=1).reshape(2, -1)
            child_opens = opens[level].reshape(2, -1).min(axis=0)
            is_split = self.cuts[level - 1] >= 0
            opens[level - 1][is_split] = np.where(
                left != right, depth + level, child_opens
            )
        parent_opens = (
            np.tile(depths[splits >= 0], 2) for depths, splits in zip(opens, self.cuts)
        )
        appears, opens = np.concatenate(
            [[0], *parent_opens], dtype=np.int32
        ), np.concatenate(opens)
        zeros, ones, negatives, positives = np.concatenate(self.counts).T
        keep_mask = (appears == 0) | (appears < opens) & (negatives + positives > 0)
        columns = [appears, opens, ones / (zeros + ones), negatives, positives]
        names = ["appears", "opens", "score", "negatives", "positives"]
        return pa.table([column[keep_mask] for column in columns], names)


def count_cells(
    batches: Iterable[pa.RecordBatch], coding: BinEncoding, trees: dict[int, Tree]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's histogram for each tree's next level as ``CELL_COUNTS_SCHEMA`` rows."""
    totals = {
        tree_id: np.zeros(tree.next_shape(), np.int64)
        for tree_id, tree in trees.items()
    }
    for binned in (binned for batch in batches for binned in coding.unpack(batch)):
        for tree_id, tree in trees.items():
            totals[tree_id] += tree.count_next(binned)
    for tree_id, counts in totals.items():
        cells = np.flatnonzero(counts)
        tree = np.full(len(cells), tree_id, np.int32)
        yield pa.record_batch(
            {"tree": tree, "cell": cells, "count": counts.take(cells)}
        )


def cut_pieces(
    batches: Iterable[pa.RecordBatch],
    coding: BinEncoding,
    trees: Sequence[Tree],
    tasks: dict[tuple[int, int], dict[int, int]],
) -> Iterator[pa.RecordBatch]:
    """Split blocks into ``NODE_BLOCK_SCHEMA`` rows for the nodes in ``tasks[tree, depth]``."""
    for binned in (binned for batch in batches for binned in coding.unpack(batch)):
        for tree_id, tree in enumerate(trees):
            for depth, (rows, nodes) in enumerate(tree.levels(binned)):
                for node, task in tasks.get((tree_id, depth), {}).items():
                    if len(
                        node_rows := rows[
                            slice(*np.searchsorted(nodes, [node, node + 1]))
                        ]
                    ):
                        block = coding.pack(binned.take(node_rows, axis=0))
                        yield _to_single_row_batch(
                            tree=tree_id, depth=depth, node=node, task=task, **block
                        )


def grow_subtree(
    node_blocks: pa.Table, coding: BinEncoding, trees: Sequence[Tree]
) -> pa.Table:
    """Grow a subtree from all blocks of one node and return it as ``NODES_SCHEMA`` rows."""
    tree_id, depth, node = (
        node_blocks[name][0].as_py() for name in ("tree", "depth", "node")
    )
    leaves = (
        trees[tree_id]
        .branch(np.concatenate([*coding.unpack(node_blocks)]), depth)
        .leaves(depth)
    )
    is_descendant = np.arange(len(leaves)) > 0
    for name, value in (("node", node), ("depth", depth)):
        column = pa.array(np.full(len(leaves), value, np.int32), mask=is_descendant)
        leaves = leaves.add_column(0, name, column)
    return leaves.add_column(0, "tree", [np.full(len(leaves), tree_id, np.int32)])
