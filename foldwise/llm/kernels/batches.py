"""Arrow batch slicing that keeps kernel memory usage independent of Spark configuration."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 * 2**20
# For multiplicative hashing: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Kernel = Callable[[pa.Array], Sequence[pa.Array]]


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def _row_bytes(values: pa.Array) -> np.ndarray:
    """Return the byte size of each string or numeric list. For structs, use the first field."""
    if pa.types.is_struct(values.type):
        return _row_bytes(values.field(0))
    if pa.types.is_list(values.type):
        return (
            pc.list_value_length(values).to_numpy() * values.type.value_type.byte_width
        )
    return pc.binary_length(values).to_numpy()


def apply_in_slices(
    kernel: Kernel, names: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace the last column, which must have no nulls, with ``kernel``'s output for it."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(_row_bytes(batch.columns[-1]))[:-1]
        slice_starts = np.flatnonzero(np.diff(byte_offsets // SLICE_BYTES, prepend=-1))
        for start, end in pairwise([*slice_starts.tolist(), batch.num_rows]):
            *passthrough_cols, values = batch.slice(start, end - start).columns
            yield pa.record_batch([*passthrough_cols, *kernel(values)], names=names)
        pa.default_memory_pool().release_unused()
