"""NumPy routines for growing ensemble trees from histograms of binned rows.

Each row contributes its weight and weighted target to its node's sums. Held-out rows have zero
weight. All terms are integers, so summation order cannot affect the choice between equally good
splits: ties go to the first feature and the lowest bin.

Like ``tree_counts``, this module is pickled by value and shipped to the executors. It must not
import any project module other than ``tree_counts``.
"""

import math
import pickle
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from foldwise.learning.tree_counts import IMPURITIES, NEVER, BinEncoding

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A node block holds serialized ``arrays`` for a subset of one tree's rows. Each step populates
# the other columns as needed.
NODE_BLOCK_SCHEMA = pa.schema(
    [(name, pa.int32()) for name in ("fit", "tree", "node", "task", "cut", "opens")]
    + [
        ("block", pa.int64()),
        ("part", pa.int64()),
        ("size", pa.int64()),
        ("arrays", pa.binary()),
    ]
)
CELL_SUMS_SCHEMA = "tree INT, cell BIGINT, total DOUBLE"
SCORE_COUNTS_SCHEMA = (
    "fit INT, cut INT, score DOUBLE, positives BIGINT, negatives BIGINT"
)

_CELLS_PER_BUNDLE = 64
_ROWS_PER_BATCH = 32_768
_NODES_PER_BATCH = 512
# Residuals are at most 4. In this unit, the sum of two million of them is an exact double.
_RESIDUAL_UNIT = 2.0**-30


def _serialize_node_block(*arrays: np.ndarray, **columns: int) -> dict:
    # Column-major order compresses better.
    pickled = pickle.dumps([*map(np.asfortranarray, arrays)])
    return columns | {
        "size": len(pickled),
        "arrays": pa.compress(pickled, "zstd", asbytes=True),
    }


def _deserialize_arrays(piece: dict) -> list[np.ndarray]:
    pickled = pa.decompress(piece["arrays"], piece["size"], "zstd")
    return [*map(np.ascontiguousarray, pickle.loads(pickled))]


def _argsort_by_leaf(leaves: np.ndarray) -> np.ndarray:
    # Downcast because NumPy sorts narrow integer types in linear time.
    return leaves.astype(np.min_scalar_type(leaves.max(initial=0))).argsort(
        kind="stable"
    )


def _splitmix64(keys: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit keys with SplitMix64, which is collision-free."""
    keys = keys * np.uint64(0x9E3779B97F4A7C15)
    keys = (keys ^ keys >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ keys >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ keys >> np.uint64(31)


class Bins:
    """A tree's candidate splits (``cuts``) and their ``features``. The last sends all rows left.

    Features with few bins are bundled, with one cell per combination of bins. The narrower rows
    are cheaper to shuffle and aggregate. ``goes_left`` gives each cell's direction for each split.
    """

    def __init__(self, feature_of: np.ndarray, bin_ends: np.ndarray):
        features = feature_of[bin_ends]
        num_bins = np.bincount(features)
        is_cut = np.append(features[1:] == features[:-1], True)
        self.cuts = bin_ends[is_cut]
        self.features = features[is_cut]
        bin_by_code = np.searchsorted(bin_ends, np.arange(len(feature_of)))
        bin_by_code -= (num_bins.cumsum() - num_bins)[feature_of]
        self._bundles = []
        strides = np.ones_like(num_bins)
        for feature in np.argsort(-num_bins, kind="stable"):
            max_width = _CELLS_PER_BUNDLE // num_bins[feature]
            bundle = next(
                (b for b in self._bundles if num_bins[b].prod() <= max_width), []
            )
            if not bundle:
                self._bundles.append(bundle)
            strides[feature] = num_bins[bundle].prod()
            bundle.append(feature)
        self._widths = [num_bins[bundle].prod() for bundle in self._bundles]
        self.bundle_of = np.argmax(
            [np.isin(self.features, b) for b in self._bundles], axis=0
        )
        split_features = self.features[:, None]
        bins = (
            np.arange(max(self._widths))
            // strides[split_features]
            % num_bins[split_features]
        )
        self.goes_left = bins <= bin_by_code[self.cuts, None]
        self._offsets = (bin_by_code * strides[feature_of]).astype(
            np.min_scalar_type(max(self._widths))
        )

    def cells(self, encoded: np.ndarray) -> np.ndarray:
        """Map encoded rows to one cell per bundle, keeping the trailing fold/label column."""
        cells = (
            sum(self._offsets.take(encoded[:, i]) for i in bundle)
            for bundle in self._bundles
        )
        return np.column_stack([*cells, encoded[:, -1]])

    def sums(
        self,
        cells: np.ndarray,
        terms: Sequence,
        rows: np.ndarray,
        groups: np.ndarray,
        num_groups: int,
    ) -> np.ndarray:
        """Sum each term over the ``rows`` that go left, indexed by term, group and split."""
        left_sums = np.empty((len(terms), num_groups, len(self.cuts)))
        cells, terms = cells.take(rows, axis=0), [term.take(rows) for term in terms]
        for bundle, width in enumerate(self._widths):
            bundle_cuts = np.flatnonzero(self.bundle_of == bundle)
            flat_indices = groups * width
            flat_indices += cells[:, bundle]
            for sums, term in zip(left_sums, terms):
                histogram = np.bincount(flat_indices, term, num_groups * width).reshape(
                    num_groups, width
                )
                sums[:, bundle_cuts] = histogram @ self.goes_left[bundle_cuts, :width].T
        return left_sums


@dataclass(frozen=True)
class EnsembleMember:
    """Training settings for one tree with ``fold`` held out. Subclasses define a per-row state."""

    fold: int
    bins: Bins
    max_depth: int

    def holds_out(self, cells: np.ndarray) -> np.ndarray:
        """Return a mask of the rows in this tree's validation fold."""
        return cells[:, -1] >> 1 == self.fold


class BoostedMember(EnsembleMember):
    """A regression tree for the residuals of logistic loss. A row's state is its margin."""

    def start(
        self, encoded: np.ndarray, block_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cells and initial states of a block's rows."""
        return self.bins.cells(encoded), np.zeros(len(encoded))

    def terms(
        self, cells: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight and weighted target of each row."""
        weights = 1.0 - self.holds_out(cells)
        signs = 2.0 * (cells[:, -1] & 1) - 1
        residuals = 4 * signs / (1 + np.exp(2 * signs * states))
        return weights, weights * np.rint(residuals / _RESIDUAL_UNIT)

    def tries(self, paths: np.ndarray) -> bool:
        """Return True, since every node evaluates every candidate split."""
        return True

    def gains(self, left: np.ndarray, total: np.ndarray) -> np.ndarray:
        """Return the variance reduction, scaled by the squared node weight."""
        right = total - left
        return (left[1] / left[0] - right[1] / right[0]) ** 2 * (left[0] * right[0])


@dataclass(frozen=True)
class BaggedMember(EnsembleMember):
    """The tree at index ``number`` in a random forest of size ``trees``.

    A training row's state is its bootstrap count; a held-out row's is its index within its block.
    A node's feature subset is derived from its path, so sampling is independent of tree depth.
    """

    impurity: str
    trees: int
    number: int
    seed: int

    def draws(self, block_id: int, size: int) -> np.ndarray:
        """Return how many times each row of a block occurs in the tree's bootstrap sample."""
        return np.random.default_rng([self.seed, self.number, block_id]).poisson(
            size=size
        )

    def start(
        self, encoded: np.ndarray, block_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cells and states of a block's sampled and held-out rows."""
        sample_counts = self.draws(block_id, len(encoded))
        held_out = self.holds_out(encoded)
        rows = np.flatnonzero(held_out | (sample_counts > 0))
        states = np.where(held_out.take(rows), rows, sample_counts.take(rows))
        return self.bins.cells(encoded.take(rows, axis=0)), states.astype(np.int32)

    def terms(
        self, cells: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight and weighted label of each row."""
        weights = np.where(self.holds_out(cells), 0.0, states)
        return weights, weights * (cells[:, -1] & 1)

    def tries(self, paths: np.ndarray) -> np.ndarray:
        """Return a mask of the candidate splits that each node evaluates.

        Each node samples ``ceil(sqrt(num_features))`` features. A single-tree forest uses them all.
        """
        num_features = int(self.bins.features[-1]) + 1
        kth = (
            num_features if self.trees == 1 else math.ceil(math.sqrt(num_features))
        ) - 1
        salts = np.random.SeedSequence([self.seed, self.number]).generate_state(
            num_features, np.uint64
        )
        hashes = _splitmix64(paths.astype(np.uint64)[:, None] + salts)
        return (hashes <= np.partition(hashes, kth)[:, kth, None]).take(
            self.bins.features, axis=1
        )

    def gains(self, left: np.ndarray, total: np.ndarray) -> np.ndarray:
        """Return the impurity decrease."""
        impurity = IMPURITIES[self.impurity]
        child_impurities = (
            n * impurity(n - n_pos, n_pos) for n, n_pos in (left, total - left)
        )
        gains = (
            impurity(total[0] - total[1], total[1]) - sum(child_impurities) / total[0]
        )
        return gains * (left[1] * total[0] != total[1] * left[0])


class Subtree:
    """The nodes grown so far from the root at ``path``. Path p has children 2p and 2p + 1.

    ``totals`` holds each node's sums and ``cuts`` its split index. A right child is stored directly
    after its sibling, and a leaf is its own left child. ``splits`` lists internal nodes by level.
    """

    def __init__(self, member: EnsembleMember, path: int = 1):
        self.member = member
        self.splits = []
        self.totals = None
        self.paths = np.array([path])
        self.lefts = np.array([0])
        self.cuts = np.array([len(member.bins.cuts) - 1])

    @property
    def may_grow(self) -> bool:
        """Whether the subtree has yet to reach the maximum depth."""
        return self.paths[-1] < 2**self.member.max_depth

    def lowest_level(self) -> np.ndarray:
        """Return the node indices of the deepest level."""
        return np.arange(
            self.lefts[self.splits[-1][0]] if self.splits else 0, len(self.paths)
        )

    def _descend(self, cells: np.ndarray, nodes: np.ndarray) -> None:
        row_offsets = np.arange(min(len(cells), _ROWS_PER_BATCH)) * cells.shape[1]
        bins = self.member.bins
        bundles = bins.bundle_of.take(self.cuts)
        offsets = self.cuts * bins.goes_left.shape[1]
        for start in range(0, len(cells), _ROWS_PER_BATCH):
            batch = nodes[start : start + _ROWS_PER_BATCH]
            cell = cells[start:].take(row_offsets[: len(batch)] + bundles.take(batch))
            np.add(
                self.lefts.take(batch),
                ~bins.goes_left.take(offsets.take(batch) + cell),
                out=batch,
            )

    def leaves_of(self, cells: np.ndarray) -> np.ndarray:
        """Return the leaf index of each row."""
        nodes = np.zeros(len(cells), np.intp)
        for _ in self.splits:
            self._descend(cells, nodes)
        return nodes

    def _best_cuts(self, nodes: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Return the index of each node's highest-gain split, or -1 if no gain is positive."""
        allowed = (
            (sums[0] > 0)
            & (sums[0] < sums[0, :, -1:])
            & self.member.tries(self.paths[nodes])
        )
        flat_indices = np.flatnonzero(allowed)
        gains = np.zeros(allowed.shape)
        left = np.array([term.take(flat_indices) for term in sums])
        total = sums[:, :, -1].take(flat_indices // sums.shape[2], axis=1)
        gains.put(flat_indices, self.member.gains(left, total))
        return np.where(gains.max(axis=1) > 0, gains.argmax(axis=1), -1)

    def split(self, nodes: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Split ``nodes`` of the deepest level; return the indices in ``nodes`` that were split."""
        if self.totals is None:
            self.totals = sums[:, :, -1]
        batches = (
            slice(i, i + _NODES_PER_BATCH)
            for i in range(0, len(nodes), _NODES_PER_BATCH)
        )
        best = np.concatenate(
            [self._best_cuts(nodes[batch], sums[:2, batch]) for batch in batches]
        )
        splittable = np.flatnonzero((best >= 0) & self.may_grow)
        if len(splittable):
            parents = nodes[splittable]
            best = best[splittable]
            bins = self.member.bins
            children = len(self.paths) + np.arange(2 * len(parents))
            self.lefts = np.append(self.lefts, children)
            self.cuts = np.append(self.cuts, np.full_like(children, len(bins.cuts) - 1))
            self.paths = np.append(self.paths, 2 * self.paths[parents, None] + [0, 1])
            self.lefts[parents], self.cuts[parents] = children[::2], best
            left = sums[:, splittable, best]
            child_sums = np.stack([left, sums[:, splittable, -1] - left], axis=2)
            self.totals = np.hstack([self.totals, child_sums.reshape(len(sums), -1)])
            self.splits.append(parents)
        return splittable

    def grow(self, cells: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Grow the full subtree from all rows at its root; return the leaf index of each row."""
        terms = self.member.terms(cells, states)
        bins = self.member.bins
        nodes = np.zeros(len(cells), np.intp)
        is_training = terms[0] > 0
        sums = bins.sums(
            cells, terms, np.flatnonzero(is_training), nodes[is_training], 1
        )
        while len(parents := self.split(self.lowest_level(), sums)):
            self._descend(cells, nodes)
            if not self.may_grow:
                break
            # Histogram subtraction: aggregate only the smaller child, then subtract it from the
            # parent to get its sibling's sums.
            level = self.lowest_level()
            is_smaller = np.zeros(len(self.paths), bool)
            smaller = 2 * np.arange(len(parents)) + self.totals[0, level].reshape(
                -1, 2
            ).argmin(1)
            is_smaller[level[smaller]] = True
            rows = np.flatnonzero(is_smaller.take(nodes) & is_training)
            child_sums = bins.sums(
                cells, terms, rows, (nodes.take(rows) - level[0]) >> 1, len(parents)
            )
            sibling_sums = sums.take(parents, axis=1) - child_sums
            sums = np.empty((len(terms), len(level), len(bins.cuts)))
            sums[:, smaller], sums[:, smaller ^ 1] = child_sums, sibling_sums
        return nodes

    def means(self) -> np.ndarray:
        """Return each node's mean target, or 0 if it has no training rows."""
        return self.totals[1] / np.maximum(self.totals[0], 1)

    def pruned(
        self, depths: Sequence[int], subtree_roots: Iterable[Sequence[int]] = ()
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's pruning threshold and probability of label 1 at each of ``depths``.

        As in ``tree_counts``, a subtree whose leaves all predict the same class is pruned to a
        leaf. The threshold (``opens``) is the smallest depth limit at which a node stays split.
        ``subtree_roots`` holds ``node, opens`` pairs for subtrees that were grown separately.
        """
        probs = self.means()
        min_depths = np.full(len(self.paths), NEVER)
        for node, min_depth in subtree_roots:
            min_depths[node] = min_depth
        for parents in reversed(self.splits):
            left = self.lefts[parents]
            depth = int(self.paths[parents[0]]).bit_length()
            disagree = (probs[left] > 0.5) != (probs[left + 1] > 0.5)
            min_depths[parents] = np.where(
                disagree, depth, np.minimum(min_depths[left], min_depths[left + 1])
            )
        scores = np.repeat(probs[:, None], len(depths), axis=1)
        for parents in self.splits:
            is_pruned = np.less(depths, min_depths[parents, None])
            for children in (self.lefts[parents], self.lefts[parents] + 1):
                scores[children] = np.where(
                    is_pruned, scores[parents], scores[children]
                )
        return min_depths, scores


def _iter_tree_blocks(
    batches: Iterable[pa.RecordBatch], coding: BinEncoding, tops: dict[int, Subtree]
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``tree, block_id, cells, states`` from node blocks or the shared input blocks."""
    for batch in batches:
        if "arrays" in batch.column_names:
            for record in batch.to_pylist():
                if record["tree"] in tops:
                    yield record["tree"], record["block"], *_deserialize_arrays(record)
        else:
            for block_id, encoded in zip(
                batch["block"].to_pylist(), coding.unpack(batch)
            ):
                for tree, top in tops.items():
                    yield tree, block_id, *top.member.start(encoded, block_id)


def sum_cells(
    batches: Iterable[pa.RecordBatch],
    coding: BinEncoding,
    tops: dict[int, Subtree],
    nodes: dict[int, np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Sum a partition's weights, weighted targets and row counts for each tree's ``nodes``.

    Yields batches matching ``CELL_SUMS_SCHEMA``.
    """
    totals = {}
    for tree, _, cells, states in _iter_tree_blocks(
        batches, coding, {i: tops[i] for i in nodes}
    ):
        member = tops[tree].member
        group_by_node = np.full(len(tops[tree].paths), -1)
        group_by_node[nodes[tree]] = np.arange(len(nodes[tree]))
        groups = group_by_node.take(tops[tree].leaves_of(cells))
        if len(rows := np.flatnonzero(groups >= 0)):
            terms = [*member.terms(cells, states), np.ones(len(cells))]
            block_sums = member.bins.sums(
                cells, terms, rows, groups.take(rows), len(nodes[tree])
            )
            totals[tree] = totals.get(tree, 0) + block_sums
    for tree, sums in totals.items():
        cells = np.flatnonzero(sums)
        tree_ids = np.full(len(cells), tree, np.int32)
        yield pa.record_batch(
            {"tree": tree_ids, "cell": cells, "total": sums.take(cells)}
        )


def cut_pieces(
    batches: Iterable[pa.RecordBatch],
    coding: BinEncoding,
    tops: dict[int, Subtree],
    tasks: dict[tuple[int, int], int],
) -> Iterator[pa.RecordBatch]:
    """Split each block's rows into one node block per leaf.

    Leaves with no assigned task are not grown further and get one ``part`` per input block.
    """
    for tree, block_id, cells, states in _iter_tree_blocks(batches, coding, tops):
        leaves, records = tops[tree].leaves_of(cells), []
        order = _argsort_by_leaf(leaves)
        sizes = np.bincount(leaves)
        for node, rows in zip(
            np.flatnonzero(sizes), np.split(order, sizes[sizes > 0].cumsum())
        ):
            routing = (
                {"task": tasks[tree, node]}
                if (tree, node) in tasks
                else {"part": block_id}
            )
            arrays = cells.take(rows, axis=0), states.take(rows)
            records.append(
                _serialize_node_block(
                    *arrays, tree=tree, node=node, block=block_id, **routing
                )
            )
        yield pa.RecordBatch.from_pylist(records, NODE_BLOCK_SCHEMA)


def boost_branch(
    group: pa.Table,
    tops: dict[int, Subtree],
    steps: Sequence[float],
    rounds: range,
    scored_rounds: Sequence[int],
    block_size: int,
) -> pa.Table:
    """Run the boosting ``rounds`` on the rows of one node.

    Returns node blocks of held-out labels and margins, where ``cut`` indexes ``scored_rounds``.
    If more rounds follow, also returns all rows with updated margins in blocks with a null ``cut``.
    """
    records, results = group.to_pylist(), []
    tree, node, part = (records[0][name] for name in ("tree", "node", "part"))
    cells, margins = map(np.concatenate, zip(*map(_deserialize_arrays, records)))
    top = tops[tree]
    held_out = top.member.holds_out(cells)
    for round_num in rounds:
        if part is None:
            subtree = Subtree(top.member, top.paths[node])
            leaves = subtree.grow(cells, margins)
        else:
            subtree, leaves = top, np.full(len(cells), node)
        # The first tree fits the -1/+1 labels, which equal half the initial residuals.
        learning_rate = 0.5 if round_num == 1 else steps[tree]
        margins += (subtree.means() * _RESIDUAL_UNIT * learning_rate).take(leaves)
        if round_num in scored_rounds:
            scored = cells[held_out, -1] & 1, margins[held_out]
            results.append(
                _serialize_node_block(
                    *scored, tree=tree, cut=scored_rounds.index(round_num)
                )
            )
    if rounds[-1] < max(scored_rounds):
        # Rows in the same leaf are similar, so sorting by leaf improves compression.
        order = _argsort_by_leaf(leaves)
        for rows in np.split(order, range(block_size, len(order), block_size)):
            results.append(
                _serialize_node_block(
                    cells.take(rows, axis=0), margins.take(rows), tree=tree
                )
            )
    return pa.Table.from_pylist(results, NODE_BLOCK_SCHEMA)


def _count_labels_by_score(
    fit: int, cut: int, labels: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    unique_scores, inverse, counts = np.unique(
        scores, return_inverse=True, return_counts=True
    )
    positives = np.bincount(inverse[labels == 1], minlength=len(unique_scores))
    keys = [np.full(len(unique_scores), key, np.int32) for key in (fit, cut)]
    names = ["fit", "cut", "score", "positives", "negatives"]
    return pa.record_batch([*keys, unique_scores, positives, counts - positives], names)


def count_margins(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield label counts per margin (``SCORE_COUNTS_SCHEMA``) from node blocks with a ``cut``."""
    for record in (record for batch in batches for record in batch.to_pylist()):
        yield _count_labels_by_score(
            record["tree"], record["cut"], *_deserialize_arrays(record)
        )


def vote_branch(
    group: pa.Table,
    tops: dict[int, Subtree],
    fits: Sequence[int],
    depths: Sequence[int],
) -> pa.Table:
    """Grow one node's subtree; return its votes on held-out rows, one node block per input block.

    ``fits`` maps each tree to the index of its forest.
    """
    records, results = group.to_pylist(), []
    tree, node, part = (records[0][name] for name in ("tree", "node", "part"))
    cell_blocks, states = zip(*map(_deserialize_arrays, records))
    block_ends = np.cumsum([*map(len, cell_blocks)])
    top = tops[tree]
    cells = np.concatenate(cell_blocks)
    states = np.concatenate(states)
    if part is None:
        subtree = Subtree(top.member, top.paths[node])
        root = 0
        leaves = subtree.grow(cells, states)
    else:
        subtree = top
        root = node
        leaves = np.full(len(cells), node)
    min_depths, scores = subtree.pruned(depths)
    held_out = np.flatnonzero(top.member.holds_out(cells))
    metadata = {
        "fit": fits[tree],
        "tree": tree,
        "node": node,
        "opens": min_depths[root],
    }
    for record, rows in zip(
        records, np.split(held_out, held_out.searchsorted(block_ends))
    ):
        # Sort by leaf so that identical votes are adjacent and compress better.
        rows = rows[_argsort_by_leaf(leaves[rows])]
        votes = states[rows], cells[rows, -1] & 1, scores[leaves[rows]]
        results.append(_serialize_node_block(*votes, block=record["block"], **metadata))
    return pa.Table.from_pylist(results, NODE_BLOCK_SCHEMA)


def count_votes(
    group: pa.Table, pruned_tops: dict[int, tuple], depths: Sequence[int]
) -> pa.Table:
    """Average a forest's votes on a block and count labels per score (``SCORE_COUNTS_SCHEMA``)."""
    records = group.sort_by("tree").to_pylist()
    votes = []
    for record in records:
        row_indices, labels, scores = _deserialize_arrays(record)
        if record["tree"] in pruned_tops:
            min_depth, top_scores = (
                array[record["node"]] for array in pruned_tops[record["tree"]]
            )
            scores = np.where(np.less(depths, min_depth), top_scores, scores)
        votes.append((row_indices, labels, scores))
    row_indices, labels, scores = map(np.concatenate, zip(*votes))
    _, first_indices, inverse = np.unique(
        row_indices, return_index=True, return_inverse=True
    )
    means = (np.bincount(inverse, column) / np.bincount(inverse) for column in scores.T)
    fit, labels = records[0]["fit"], labels[first_indices]
    counts = [
        _count_labels_by_score(fit, cut, labels, mean) for cut, mean in enumerate(means)
    ]
    return pa.Table.from_batches(counts)
