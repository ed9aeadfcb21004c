"""NumPy and Arrow routines for ALS: normal equations and a non-negative least squares solver.

This module is pickled by value so executors don't need the package installed. It must therefore not
import anything else from the package.
"""

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Ratings sorted by ``ids`` in a CSR-like layout: ``starts`` holds each id's segment offset, and
# ``places`` indexes into ``partners``, the ids on the opposite side.
# Per-rating arrays are stored as bytes in the narrowest lossless dtype.
PACKED_BLOCK_SCHEMA = (
    "block INT, ids ARRAY<BIGINT>, starts ARRAY<INT>, readers ARRAY<ARRAY<INT>>, "
    "partners ARRAY<BIGINT>, places BINARY, ratings BINARY, folds BINARY"
)
# Each row holds either an id's solved ``factors`` or partial ``sums`` of its normal equations: the
# upper triangle of the Gram matrix, the right-hand side and the rating count.
SOLUTIONS_SCHEMA = (
    "id BIGINT, readers ARRAY<INT>, sums ARRAY<DOUBLE>, factors ARRAY<FLOAT>"
)

# Keeps the equations solvable for an id with fewer ratings than the rank.
MIN_REGULARIZATION = 1e-6
_FULL_EXCHANGES = 3
_TOLERANCE = 1e-11
_MAX_ITERATIONS = 10_000
# Batch sizes are chosen so that the working arrays fit in the CPU cache.
_RATINGS_PER_BATCH = 8_192
_SYSTEMS_PER_BATCH = 1_024
_RATING_TYPES = {
    np.dtype(dtype).itemsize: dtype for dtype in (np.int8, np.float32, np.float64)
}


def equation_bytes(rank: int) -> int:
    """Return the size in bytes of one id's ``sums``."""
    return 8 * (rank + 1) * (rank + 2) // 2


def _flatten(list_column: pa.ChunkedArray) -> pa.Array:
    return list_column.combine_chunks().flatten()


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _collect_distinct_by_group(
    groups: np.ndarray, values: np.ndarray, num_groups: int
) -> pa.ListArray:
    """Collect distinct values per zero-based group. Inputs must be non-negative 32-bit integers."""
    pairs = np.unique(groups.astype(np.int64) << 32 | values)
    offsets = np.searchsorted(pairs >> 32, np.arange(num_groups + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pairs.astype(np.int32))


def _downcast_ratings(ratings: np.ndarray) -> np.ndarray:
    with np.errstate(invalid="ignore", over="ignore"):
        candidates = (ratings.astype(dtype) for dtype in _RATING_TYPES.values())
        return next(
            arr for arr in candidates if np.array_equal(arr, ratings, equal_nan=True)
        )


def pack_block(ratings: pa.Table) -> pa.Table:
    """Pack one block's ``id, partner, rating, reader`` into a single PACKED_BLOCK_SCHEMA row.

    ``reader`` is the block that holds the same rating on the opposite side. The optional ``fold``
    column ranges from 0 to 255.
    """
    ratings = ratings.sort_by(
        [(name, "ascending") for name in ("id", "partner", "rating")]
    )
    ids, starts, id_indices = np.unique(
        ratings["id"], return_index=True, return_inverse=True
    )
    partners, partner_indices = np.unique(ratings["partner"], return_inverse=True)
    list_columns = {
        "ids": ids,
        "starts": starts.astype(np.int32),
        "readers": _collect_distinct_by_group(
            id_indices, ratings["reader"].to_numpy(), len(ids)
        ),
        "partners": partners,
    }
    folds = ratings["fold"] if "fold" in ratings.column_names else pa.array([])
    binary_columns = {
        "places": partner_indices.astype(np.min_scalar_type(len(partners))),
        "ratings": _downcast_ratings(ratings["rating"].to_numpy().astype(np.float64)),
        "folds": folds.cast(pa.uint8()).to_numpy(),
    }
    packed = {
        name: pa.ListArray.from_arrays([0, len(arr)], arr)
        for name, arr in list_columns.items()
    }
    packed |= {name: pa.array([arr.tobytes()]) for name, arr in binary_columns.items()}
    return pa.table({"block": ratings["block"][:1], **packed})


def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply :func:`pack_block` to each row, where every column except ``block`` is a list."""
    for row in _blocks(batches):
        columns = {
            name: _flatten(row[name]) for name in row.column_names if name != "block"
        }
        block_ids = pa.repeat(row["block"][0], len(columns["id"]))
        yield from pack_block(pa.table({"block": block_ids, **columns})).to_batches()


def _compute_segment_sums(
    factors: np.ndarray,
    factor_indices: np.ndarray,
    ratings: np.ndarray,
    starts: np.ndarray,
) -> np.ndarray:
    """Compute the normal equation ``sums`` for each segment of ratings.

    ``factor_indices`` maps each rating to its partner's row in ``factors``. Segments of equal
    length are stacked so they can share one batched matrix product.
    """
    rank = factors.shape[1]
    triu_rows, triu_cols = np.triu_indices(rank)
    flat_indices = np.append(
        triu_rows * (rank + 1) + triu_cols, rank * (rank + 1) + np.arange(rank)
    )
    padded_factors = np.pad(factors.astype(np.float64), ((0, 0), (0, 1)))
    lengths = np.diff(starts, append=len(ratings))
    sums = np.empty((len(starts), len(flat_indices) + 1))
    sums[:, -1] = lengths
    by_length = np.argsort(lengths, kind="stable")
    for length_group in np.split(
        by_length, np.flatnonzero(np.diff(lengths[by_length])) + 1
    ):
        offsets = np.arange(lengths[length_group[0]])
        batch_size = max(1, _RATINGS_PER_BATCH // len(offsets))
        for batch_start in range(0, len(length_group), batch_size):
            segments = length_group[batch_start : batch_start + batch_size]
            rows = starts[segments, None] + offsets
            stacked = padded_factors.take(factor_indices.take(rows), axis=0)
            stacked[..., -1] = ratings.take(rows)
            products = stacked.transpose(0, 2, 1) @ stacked
            sums[segments, :-1] = products.reshape(len(segments), -1).take(
                flat_indices, axis=1
            )
    return sums


def _extract_arrays(block: pa.Table, *names: str) -> list[np.ndarray]:
    return [_flatten(block[name]).to_numpy() for name in names]


def _unpack_segments(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode a packed block's ``places``, ``ratings`` and ``starts``."""
    partners, starts = _extract_arrays(block, "partners", "starts")
    partner_indices = np.frombuffer(
        block["places"][0].as_py(), np.min_scalar_type(len(partners))
    )
    buffer = block["ratings"][0].as_py()
    return (
        partner_indices,
        np.frombuffer(buffer, _RATING_TYPES[len(buffer) // len(partner_indices)]),
        starts,
    )


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    return (
        pa.table(batch.slice(row, 1)) for batch in batches for row in range(len(batch))
    )


def without_fold(
    batches: Iterable[pa.RecordBatch], fold: int
) -> Iterator[pa.RecordBatch]:
    """Filter out one fold's ratings and drop empty blocks. Assumes that every reader is 0."""
    for block in _blocks(batches):
        keep_mask = np.frombuffer(block["folds"][0].as_py(), np.uint8) != fold
        if count := np.count_nonzero(keep_mask):
            ids, partners = _extract_arrays(block, "ids", "partners")
            partner_indices, ratings, starts = _unpack_segments(block)
            filtered_columns = {
                "block": pa.repeat(block["block"][0], count),
                "id": np.repeat(ids, np.diff(starts, append=len(keep_mask)))[keep_mask],
                "reader": np.zeros(count, np.int32),
                "partner": partners[partner_indices[keep_mask]],
                "rating": ratings[keep_mask],
            }
            yield from pack_block(pa.table(filtered_columns)).to_batches()


def _lookup_factors(factor_list: pa.ChunkedArray, ids: np.ndarray) -> np.ndarray:
    """Look up ``ids`` in one ``id, factors`` list, which must be sorted and contain all of them."""
    sorted_ids, factors = _flatten(factor_list).flatten()
    matrix = factors.flatten().to_numpy().reshape(len(sorted_ids), -1)
    return matrix[np.searchsorted(sorted_ids.to_numpy(), ids)]


def _build_partial_equations(block: pa.Table, partners: pa.Table) -> pa.Table:
    """Build partial normal equations for a block's ids from its partners' ``id, factors``."""
    factors = (
        _flatten(partners.sort_by("id")["factors"])
        .to_numpy()
        .reshape(len(partners), -1)
    )
    sums = _compute_segment_sums(factors, *_unpack_segments(block))
    return pa.table(
        {
            "id": _flatten(block["ids"]),
            "readers": _flatten(block["readers"]),
            "sums": _to_list_array(sums),
        }
    )


def _to_unsolved_batch(ids: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
    """Wrap partial sums in a SOLUTIONS_SCHEMA batch with empty ``readers``."""
    return pa.record_batch(
        {
            "id": ids,
            "readers": _to_list_array(np.empty((len(ids), 0), np.int32)),
            "sums": _to_list_array(sums),
            "factors": pa.nulls(len(ids), pa.list_(pa.float32())),
        }
    )


def end_equations(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial equations for each block's first and last id, using its ``partner_factors``."""
    for block in _blocks(batches):
        ids, partners = _extract_arrays(block, "ids", "partners")
        partner_indices, ratings, starts = _unpack_segments(block)
        factors = _lookup_factors(block["partner_factors"], partners)
        bounds = np.append(starts, len(ratings))
        for i in sorted({0, len(ids) - 1}):
            segment = slice(*bounds[i : i + 2])
            yield _to_unsolved_batch(
                ids[[i]],
                _compute_segment_sums(
                    factors, partner_indices[segment], ratings[segment], starts[:1]
                ),
            )


def _compute_partner_sums(block: pa.Table, factors: np.ndarray) -> np.ndarray:
    """Compute partial sums for a block's partners, given the factors of the block's own ids."""
    partner_indices, ratings, starts = _unpack_segments(block)
    id_indices = np.repeat(
        np.arange(len(starts), dtype=np.int32),
        np.diff(starts, append=len(partner_indices)),
    )
    counts = np.bincount(partner_indices)
    # A stable sort runs in linear time on narrow integer types.
    order = np.argsort(partner_indices, kind="stable")
    return _compute_segment_sums(
        factors, id_indices.take(order), ratings.take(order), counts.cumsum() - counts
    )


def _solve_positive_definite(matrices: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Run batched Gaussian elimination. Positive definite systems need no pivoting."""
    a = matrices.transpose(1, 2, 0).copy()
    x = rhs.T.copy()
    for row in range(1, len(x)):
        multipliers = a[:row, row] / a.diagonal().T[:row]
        a[row, row:] -= np.einsum("kn,kjn->jn", multipliers, a[:row, row:])
        x[row] -= np.einsum("kn,kn->n", multipliers, x[:row])
    for row in reversed(range(len(x))):
        x[row] /= a[row, row]
        x[:row] -= a[:row, row] * x[row]
    return x.T


def solve_non_negative(matrices: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Return the exact x >= 0 that minimizes x'Ax / 2 - b'x for each positive definite A and its b.

    Uses block principal pivoting (Kim and Park, SIAM J. Sci. Comput. 33, 2011). All infeasible
    variables are exchanged between the free and active (zero) sets at once. If that stops making
    progress, only the last infeasible variable is exchanged, which prevents cycling.
    """
    num_systems, rank = rhs.shape
    solutions = _solve_positive_definite(matrices, rhs)
    is_free = solutions >= 0
    min_infeasible = np.full(num_systems, rank + 1)
    exchanges_left = np.zeros(num_systems, int)
    # Most unconstrained solutions are already non-negative and need no further work.
    rows = np.flatnonzero((solutions < 0).any(axis=1))
    for _ in range(_MAX_ITERATIONS):
        a = matrices[rows]
        b = rhs[rows]
        free = is_free[rows]
        reduced = np.where(free[:, :, None] & free[:, None, :], a, np.eye(rank))
        x = np.linalg.solve(reduced, (b * free)[..., None])
        solutions[rows] = x[..., 0]
        kkt_values = np.where(
            free, x[..., 0] * a.diagonal(axis1=1, axis2=2), (a @ x)[..., 0] - b
        )
        is_infeasible = kkt_values < -_TOLERANCE * np.abs(b).max(axis=1, keepdims=True)
        unsolved = is_infeasible.any(axis=1)
        rows = rows[unsolved]
        is_infeasible = is_infeasible[unsolved]
        if not len(rows):
            return np.maximum(solutions, 0)
        num_infeasible = is_infeasible.sum(axis=1)
        exchanges_left[rows] = np.where(
            num_infeasible < min_infeasible[rows],
            _FULL_EXCHANGES,
            exchanges_left[rows] - 1,
        )
        min_infeasible[rows] = np.minimum(min_infeasible[rows], num_infeasible)
        is_last = is_infeasible.cumsum(axis=1) == num_infeasible[:, None]
        is_free[rows] ^= is_infeasible & (
            is_last | (exchanges_left[rows] >= 0)[:, None]
        )
    raise ArithmeticError(
        "the equations are too ill-conditioned; raise the regularization"
    )


def _sum_by_id(rows: pa.Table, carryover: list[pa.Table]) -> pa.Table:
    rows = pa.concat_tables([*(table.cast(rows.schema) for table in carryover), rows])
    ids, starts, id_indices = np.unique(
        rows["id"], return_index=True, return_inverse=True
    )
    sums = np.add.reduceat(
        _flatten(rows["sums"]).to_numpy().reshape(len(rows), -1), starts
    )
    reader_groups = id_indices[pc.list_parent_indices(rows["readers"].combine_chunks())]
    readers = _collect_distinct_by_group(
        reader_groups, _flatten(rows["readers"]).to_numpy(), len(ids)
    )
    return pa.table({"id": ids, "readers": readers, "sums": _to_list_array(sums)})


@dataclass(frozen=True)
class NormalEquationSolver:
    """Solves each id's normal equations once all of its partial sums are aggregated."""

    rank: int
    regularization: float

    def _factors(self, sums: np.ndarray) -> np.ndarray:
        triu_rows, triu_cols = np.triu_indices(self.rank)
        gram_indices = np.empty((self.rank, self.rank), int)
        gram_indices[triu_rows, triu_cols] = gram_indices[triu_cols, triu_rows] = (
            np.arange(len(triu_rows))
        )
        ridge = max(self.regularization, MIN_REGULARIZATION) * np.eye(self.rank)
        sums = sums.reshape(-1, len(triu_rows) + self.rank + 1)
        factors = np.empty((len(sums), self.rank), np.float32)
        for batch_start in range(0, len(sums), _SYSTEMS_PER_BATCH):
            batch_slice = slice(batch_start, batch_start + _SYSTEMS_PER_BATCH)
            means = sums[batch_slice, :-1] / sums[batch_slice, -1:]
            matrices = means.take(gram_indices, axis=1) + ridge
            factors[batch_slice] = solve_non_negative(matrices, means[:, -self.rank :])
        return factors

    def _solved(self, equations: pa.Table) -> pa.Table:
        factors = self._factors(_flatten(equations["sums"]).to_numpy())
        result = equations.set_column(
            2, "sums", pa.nulls(len(factors), equations["sums"].type)
        )
        return result.append_column("factors", _to_list_array(factors))

    def _own_factors(self, block: pa.Table) -> np.ndarray:
        """Return the block's initial ``guess`` if present, else solve using ``partner_factors``.

        If the first and last id may span other blocks, their factors come from ``end_factors``.
        """
        ids, partners = _extract_arrays(block, "ids", "partners")
        if "guess" in block.column_names:
            return _extract_arrays(block, "guess")[0].reshape(len(ids), -1)
        partner_factors = _lookup_factors(block["partner_factors"], partners)
        factors = self._factors(
            _compute_segment_sums(partner_factors, *_unpack_segments(block))
        )
        if "end_factors" in block.column_names:
            factors[[0, -1]] = _lookup_factors(block["end_factors"], ids[[0, -1]])
        return factors

    def partner_equations(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Solve a partition's blocks and aggregate the resulting partial sums per partner."""
        ids, totals = np.empty(0, np.int64), None
        for block in _blocks(batches):
            [partners] = _extract_arrays(block, "partners")
            sums = _compute_partner_sums(block, self._own_factors(block))
            merged_ids = np.union1d(ids, partners)
            merged_sums = np.zeros((len(merged_ids), sums.shape[1]))
            merged_sums[np.searchsorted(merged_ids, partners)] = sums
            if len(ids):
                merged_sums[np.searchsorted(merged_ids, ids)] += totals
            ids, totals = merged_ids, merged_sums
        if len(ids):
            yield _to_unsolved_batch(ids, totals)

    def inner_factors(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield ``id, factors`` for a partition's blocks, excluding the ids in ``end_factors``."""
        for block in _blocks(batches):
            factors = _to_list_array(self._own_factors(block))
            solutions = pa.record_batch(
                {"id": _flatten(block["ids"]), "factors": factors}
            )
            yield solutions[1:-1] if "end_factors" in block.column_names else solutions

    def solve_block(
        self, block: pa.Table, partners: pa.Table, has_split_ids: bool
    ) -> pa.Table:
        """Solve one block and return SOLUTIONS_SCHEMA rows.

        With ``has_split_ids``, the first and last id may span other blocks and are left unsolved.
        """
        equations = _build_partial_equations(block, partners)
        if not has_split_ids:
            return self._solved(equations)
        boundary_rows = equations.take(sorted({0, len(equations) - 1}))
        unsolved = boundary_rows.append_column(
            "factors", pa.nulls(len(boundary_rows), pa.list_(pa.float32()))
        )
        return pa.concat_tables([self._solved(equations[1:-1]), unsolved])

    def solve_ends(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Aggregate and solve partial SOLUTIONS_SCHEMA rows, passing solved rows through.

        The input must be sorted by id. One id may span any number of batches.
        """
        carryover = []
        for batch in batches:
            yield batch.filter(batch["sums"].is_null())
            partial_sums = pa.table(
                batch.filter(batch["sums"].is_valid())
            ).drop_columns("factors")
            if len(partial_sums):
                equations = _sum_by_id(partial_sums, carryover)
                yield from self._solved(equations[:-1]).to_batches()
                carryover = [equations[-1:]]
        for last_row in carryover:
            yield from self._solved(last_row).to_batches()
