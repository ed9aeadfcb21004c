"""Split text into independently tokenizable chunks, so each distinct chunk is tokenized once."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldwise.llm.kernels.batches import lengths_to_offsets

# Unicode whitespace, plus the space marker used in SentencePiece vocabularies.
SPACES = "\t\n\x0b\x0c\r \x85\xa0           " "     　▁"
# Common trailing punctuation, worth splitting from a word when the vocabulary allows it.
PUNCTUATION = '.,!?;:)"#$%&*'


def to_raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and its n + 1 value offsets."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_raw_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from bytes and offsets. The inverse of :func:`to_raw_bytes`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of a string array and its n + 1 value offsets."""
    utf32_bytes = to_raw_bytes(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<i4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _filter_whitespace_ends(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the offsets in ``ends`` that immediately follow a character in ``SPACES``."""
    encoded_spaces = [space.encode() for space in SPACES]
    ends = ends[
        _build_byte_mask(bytes(seq[-1] for seq in encoded_spaces))[data[ends - 1]]
    ]
    is_match = np.zeros(len(ends), bool)
    suffixes = np.zeros(len(ends), np.int32)
    for length in (1, 2, 3):
        suffixes |= data.take(ends - length, mode="clip").astype(np.int32) << 8 * (
            length - 1
        )
        is_match |= np.isin(
            suffixes,
            [int.from_bytes(seq) for seq in encoded_spaces if len(seq) == length],
        )
    return ends[is_match]


@dataclass(frozen=True)
class Chunks:
    """Dictionary-encoded text chunks, where ``which`` holds indices into ``distinct``.

    The chunk indices for text i are ``which[bounds[i]:bounds[i + 1]]``. Chunks are never empty.
    """

    distinct: pa.Array
    which: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, punctuation: str) -> "Chunks":
        """Split before each word-ending space, and between an ASCII letter and ``punctuation``."""
        data, text_offsets = to_raw_bytes(texts)
        is_boundary = np.append(data == ord(" "), True)
        is_boundary[_filter_whitespace_ends(data, np.flatnonzero(is_boundary[:-1]))] = (
            False
        )
        punct_positions = np.flatnonzero(_build_byte_mask(punctuation.encode())[data])
        prev_lower = data[punct_positions - 1] | 0x20
        is_boundary[
            punct_positions[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))]
        ] = True
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        encoded = from_raw_bytes(data, chunk_offsets).dictionary_encode()
        distinct = encoded.dictionary.cast(pa.large_string())
        return cls(
            distinct,
            encoded.indices.to_numpy(),
            np.searchsorted(chunk_offsets, text_offsets),
        )
