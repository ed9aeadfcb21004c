"""BPE encoding and decoding for vocabularies in the ``tokenizers`` library format."""

import re
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

from foldwise.llm.kernels.batches import lengths_to_offsets
from foldwise.llm.kernels.chunks import (
    PUNCTUATION,
    Chunks,
    to_code_points,
    from_raw_bytes,
    to_raw_bytes,
)
from foldwise.llm.kernels.pair_index import TOMBSTONE, BOUNDARY, Merges, merge_in_place

PACKED_ID = np.dtype("<u4")
# End of the Latin, Greek and Cyrillic range. None of these letters combines with a neighbour.
PLAIN_LETTERS_END = 0x530


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer state that a task needs for encoding. ``added`` tokens are matched first."""

    ids: dict[str, int]
    merges: Merges
    word_end: str
    added: dict[str, int]
    added_pattern: re.Pattern
    normalizer: Normalizer | None
    pre_tokenizer: PreTokenizer

    def chunks(self, texts: pa.Array) -> Chunks:
        """Split texts into words and punctuation, keeping added tokens intact."""
        return Chunks.of(texts, "".join(set(PUNCTUATION).difference(*self.added)))

    def pre_tokens(self, text: str) -> list[str]:
        """Normalize text and split it into pre-tokens, within which symbols may merge."""
        if self.normalizer is not None:
            text = self.normalizer.normalize_str(text)
        return [pre_token for pre_token, _ in self.pre_tokenizer.pre_tokenize_str(text)]

    def symbols(self, chunk: str) -> list[int]:
        """Return each pre-token's symbols followed by ``BOUNDARY``, skipping unknown characters."""
        symbols = []
        for part in self.added_pattern.split(chunk):
            if part in self.added:
                symbols += (self.added[part], BOUNDARY)
                continue
            for pre_token in self.pre_tokens(part):
                char_ids = map(
                    self.ids.get, [*pre_token[:-1], pre_token[-1] + self.word_end]
                )
                symbols += (
                    *(symbol for symbol in char_ids if symbol is not None),
                    BOUNDARY,
                )
        return symbols


class PlainWordLookup:
    """Lookup-table fast path for the common case where a chunk is one word of plain letters.

    The tables cache the output of :meth:`Vocabulary.symbols` for each letter and a leading space.
    """

    def __init__(self, vocabulary: Vocabulary):
        # Per code point: up to two symbols, plus a slot for BOUNDARY after a word's last letter.
        self._inner = np.full((PLAIN_LETTERS_END + 1, 3), TOMBSTONE, np.int32)
        self._last = self._inner.copy()
        self._is_letter = np.zeros(PLAIN_LETTERS_END + 1, bool)
        for code_point in range(PLAIN_LETTERS_END):
            inner_ids = vocabulary.symbols(f"a{chr(code_point)}a")[1:-2]
            last_ids = vocabulary.symbols(f"a{chr(code_point)}")[1:]
            if (
                chr(code_point).isalpha()
                and BOUNDARY not in inner_ids
                and len(inner_ids) == len(last_ids) - 1 <= 2
            ):
                (
                    self._inner[code_point, : len(inner_ids)],
                    self._last[code_point, : len(last_ids)],
                ) = (inner_ids, last_ids)
                self._is_letter[code_point] = bool(inner_ids)
        space_ids = vocabulary.symbols(" a")[:-2]
        self._inner[ord(" "), : len(space_ids)] = space_ids

    def spell(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of plain-word chunks and their symbols, with ``BOUNDARY`` after each word."""
        code_points, offsets = to_code_points(chunks)
        code_points = np.minimum(code_points, PLAIN_LETTERS_END)
        starts, lengths = offsets[:-1], np.diff(offsets)
        is_supported = self._is_letter.take(code_points)
        is_supported[starts] |= (code_points[starts] == ord(" ")) & (lengths > 1)
        is_plain = np.logical_and.reduceat(is_supported, starts)
        code_points = code_points[np.repeat(is_plain, lengths)]
        symbols = self._inner.take(code_points, axis=0)
        last_positions = np.cumsum(lengths[is_plain]) - 1
        symbols[last_positions] = self._last[code_points[last_positions]]
        return is_plain, symbols[symbols != TOMBSTONE]


def _unpack_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array into flattened token ids and per-row offsets."""
    data, byte_offsets = to_raw_bytes(packed)
    if (byte_offsets % PACKED_ID.itemsize).any():
        raise ValueError(f"packed ids take {PACKED_ID.itemsize} bytes each")
    return data.view(PACKED_ID), byte_offsets // PACKED_ID.itemsize


class Encoder:
    """Kernel that returns each text's token ids (as a list or ``packed`` bytes) and token count."""

    def __init__(self, vocabulary: Vocabulary, packed: bool):
        self._vocabulary = vocabulary
        self._plain_words = PlainWordLookup(vocabulary)
        self._packed = packed

    def _packed_ids(self, chunks: pa.Array) -> pa.LargeBinaryArray:
        """Return each chunk's packed token ids, merging all pre-tokens with one pair index."""
        is_plain, plain_symbols = self._plain_words.spell(chunks)
        fallback_symbols = [
            self._vocabulary.symbols(chunk)
            for chunk in chunks.filter(~is_plain).to_pylist()
        ]
        symbols = np.concatenate(
            ([BOUNDARY], plain_symbols, np.fromiter(chain(*fallback_symbols), int)),
            dtype=np.int32,
        )
        lengths = np.diff(
            np.flatnonzero(plain_symbols == BOUNDARY), prepend=-1
        ).tolist() + [*map(len, fallback_symbols)]
        merge_in_place(symbols, self._vocabulary.merges)

        id_offsets = lengths_to_offsets(symbols[1:] >= 0)[lengths_to_offsets(lengths)]
        ids = symbols[symbols >= 0].astype(PACKED_ID)
        packed_plain_first = from_raw_bytes(ids, id_offsets * PACKED_ID.itemsize)
        positions = np.where(
            is_plain, is_plain.cumsum(), is_plain.sum() + (~is_plain).cumsum()
        )
        return packed_plain_first.take(positions - 1)

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        chunks = self._vocabulary.chunks(texts)
        data, chunk_offsets = to_raw_bytes(
            self._packed_ids(chunks.distinct).take(chunks.which)
        )
        packed = from_raw_bytes(data, chunk_offsets[chunks.bounds])
        ids, offsets = _unpack_ids(packed)
        if self._packed:
            column = packed.cast(pa.binary())
        else:
            column = pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), ids.view(np.int32)
            )
        return [column, pa.array(np.diff(offsets))]


@dataclass(frozen=True)
class Decoder:
    """Kernel that decodes token ids to text. ``spellings`` maps each id to its bytes, or null."""

    spellings: pa.LargeBinaryArray
    separator: bytes

    def __call__(self, column: pa.Array) -> list[pa.Array]:
        if pa.types.is_list(column.type):
            ids = column.flatten().fill_null(-1).to_numpy()
            offsets = lengths_to_offsets(pc.list_value_length(column).to_numpy())
        else:
            ids, offsets = _unpack_ids(column)
        token_bytes = self.spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
        )
        if token_bytes.null_count:
            offsets = lengths_to_offsets(
                token_bytes.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            token_bytes = token_bytes.drop_null()
        tokens = pa.LargeListArray.from_arrays(offsets, token_bytes)
        joined = pc.binary_join(tokens, pa.scalar(self.separator, pa.large_binary()))
        return [
            pa.array(
                [raw.decode(errors="replace") for raw in joined.to_pylist()],
                pa.string(),
            )
        ]


def encode_and_decode(
    encoder: Encoder, decoder: Decoder, texts: pa.Array
) -> list[pa.Array]:
    """Round-trip texts, returning their token ids, token counts and decoded text."""
    ids, counts = encoder(texts)
    return [ids, counts, *decoder(ids)]
