"""BPE encoding and decoding using vocabulary files from the tokenizers library.

Each task splits its texts into words and applies merges to the distinct words using a pair
occurrence index (:mod:`foldwise.llm.kernels.pair_index`). The tokenizers library handles only
normalization and pre-tokenization, which depend on its Unicode tables. No shuffle is required.
"""

import json
import re
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, lit
from pyspark.sql.types import BinaryType
from tokenizers import Tokenizer

from foldwise.llm.kernels.codec import Decoder, Encoder, Vocabulary, encode_and_decode
from foldwise.llm.kernels.pair_index import Merges
from foldwise.llm.kernels.pairs import PairTable
from foldwise.llm.tasks import map_column
from foldwise.llm.text import sanitize_utf8
from foldwise.llm.tokenizer_files import PROBE_TEXT

UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
# Byte-level vocabularies map these bytes to the same code points, and the rest to U+0100 onwards.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def _find_unsupported_features(spec: dict) -> list[str]:
    unsupported = [
        name for name in UNSUPPORTED_MODEL_OPTIONS if spec["model"].get(name)
    ]
    if spec["model"]["type"] != "BPE" or not spec["pre_tokenizer"]:
        unsupported.append("anything but BPE over pre-tokens")
    for token in spec["added_tokens"]:
        if " " in token["content"] or any(
            token[name] for name in UNSUPPORTED_TOKEN_OPTIONS
        ):
            unsupported.append(f"the added token {token['content']!r}")
    return unsupported


def _merges(model: dict) -> Merges:
    vocab = model["vocab"]
    rules = [
        (vocab[left], vocab[right], vocab[left + right])
        for left, right in model["merges"]
    ]
    used_ids, seen_pairs = set(), set()
    for left, right, merged in rules:
        if merged in used_ids or (left, right) in seen_pairs:
            raise ValueError(
                "merges must be distinct, and make each token before it is used"
            )
        used_ids.update((left, right))
        seen_pairs.add((left, right))
    return Merges(rules, PairTable(rule[:2] for rule in rules))


def load_vocabulary(tokenizer_path: str) -> Vocabulary:
    """Load a tokenizer file, rejecting it if encoding would differ from the tokenizers library."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    spec = json.loads(tokenizer.to_str())
    if unsupported := _find_unsupported_features(spec):
        raise ValueError(f"{tokenizer_path} is not supported: {', '.join(unsupported)}")
    added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    added_regex = "|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
    vocabulary = Vocabulary(
        ids=spec["model"]["vocab"],
        merges=_merges(spec["model"]),
        word_end=spec["model"]["end_of_word_suffix"] or "",
        added=added_tokens,
        added_pattern=re.compile(f"({added_regex or '(?!)'})"),
        normalizer=tokenizer.normalizer,
        pre_tokenizer=tokenizer.pre_tokenizer,
    )
    chunks = vocabulary.chunks(pa.array([PROBE_TEXT]))
    ordered_chunks = chunks.distinct.take(chunks.which).to_pylist()
    chunk_pre_tokens = [
        token for chunk in ordered_chunks for token in vocabulary.pre_tokens(chunk)
    ]
    if chunk_pre_tokens != vocabulary.pre_tokens(PROBE_TEXT):
        raise ValueError(
            f"{tokenizer_path} is not supported: its pre-tokens reach across words"
        )
    return vocabulary


def _build_unicode_to_byte_map() -> dict[int, int]:
    non_printable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    return {byte: byte for byte in PRINTABLE_BYTES} | dict(
        enumerate(non_printable, start=0x100)
    )


def load_decoder(tokenizer_path: str) -> Decoder:
    """Load a tokenizer file's decoder, which is either byte-level or joins tokens with spaces."""
    spec = json.loads(Tokenizer.from_file(tokenizer_path).to_str())
    vocab = spec["model"]["vocab"]
    decoder_type = (spec["decoder"] or {}).get("type")
    if decoder_type == "ByteLevel":
        unicode_to_byte = _build_unicode_to_byte_map()
        id_to_bytes = {
            vocab[token]: token.translate(unicode_to_byte).encode("latin-1")
            for token in vocab
        }
    elif decoder_type is None:
        id_to_bytes = {vocab[token]: token.encode() for token in vocab}
    else:
        raise ValueError(
            f"{tokenizer_path} is not supported: its decoder is {decoder_type}"
        )
    id_to_bytes |= {
        token["id"]: token["content"].encode() for token in spec["added_tokens"]
    }
    token_bytes = pa.array(
        map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.large_binary()
    )
    return Decoder(token_bytes, separator=b"" if decoder_type else b" ")


def _encoded_schema(packed: bool) -> str:
    return f"token_ids {'BINARY' if packed else 'ARRAY<INT>'}, n_tokens BIGINT"


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    keep: Sequence[str] = ("doc_id",),
    packed: bool = False,
) -> DataFrame:
    """Tokenize ``text`` and return the ``keep`` columns with ``token_ids`` and ``n_tokens``.

    The ids match the tokenizers library with no BOS/EOS tokens, truncation or padding. Special
    tokens that appear literally in the text map to their ids. Ids are returned as an array or, if
    ``packed``, as little-endian unsigned 32-bit integers, the format used by training shards.

    Null text yields no tokens, and invalid UTF-8 is replaced with U+FFFD. Rows are not
    deduplicated. Output columns overwrite any ``keep`` columns with the same name.
    """
    encoder = Encoder(load_vocabulary(tokenizer_path), packed)
    return map_column(
        docs, sanitize_utf8("text"), encoder, _encoded_schema(packed), keep
    )


def decode(
    encoded_df: DataFrame, tokenizer_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode array or packed ``token_ids`` and return the ``keep`` columns with ``text``.

    Special tokens are included in the text. Null and out-of-vocabulary ids are skipped, a null list
    decodes to an empty string, and a ``keep`` column named ``text`` is overwritten.
    """
    is_packed = isinstance(encoded_df.schema["token_ids"].dataType, BinaryType)
    token_ids = coalesce("token_ids", lit(b"") if is_packed else array())
    return map_column(
        encoded_df, token_ids, load_decoder(tokenizer_path), "text STRING", keep
    )


def round_trip(
    docs: DataFrame,
    tokenizer_path: str,
    keep: Sequence[str] = ("doc_id",),
    packed: bool = False,
) -> DataFrame:
    """Like :func:`encode`, but also decode the ids into a ``decoded`` column.

    This uses one Python worker per task, whereas chaining :func:`encode` and :func:`decode` uses two.
    """
    encoder = Encoder(load_vocabulary(tokenizer_path), packed)
    kernel = partial(encode_and_decode, encoder, load_decoder(tokenizer_path))
    output_schema = f"{_encoded_schema(packed)}, decoded STRING"
    return map_column(docs, sanitize_utf8("text"), kernel, output_schema, keep)
