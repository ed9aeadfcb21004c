"""Encoding, decoding and counting, against the libraries. All text is made up for the tests."""

import json
import struct
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from foldwise.llm import bpe, queries
from foldwise.llm.kernels import batches
from foldwise.llm.kernels.codec import Encoder
from foldwise.llm.token_counts import count_tokens, load_token_counter
from foldwise.llm.tokenizer_files import PIECE_BPE, WORD_BPE, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

BYTE_BPE_FILE = "byte_bpe_50k.json"
LONG_TEXTS = [
    " ".join(generate_words(0, 30_000)),
    "".join(generate_words(1, 300)[::3]) * 200,
    " " * 50_000,
]
TEXT_FRAGMENTS = [
    *"aabeht  \n'.,!<|>1éΣ▁\xa0\u0301",
    "the",
    "ing",
    "'s",
    "    ",
    "<|endoftext|>",
]
TEXT_BATCHES = st.lists(
    st.lists(
        st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
    ).map("".join),
    min_size=1,
)
LOW_CODE_POINT_TEXTS = [
    f"{chr(code)} x{chr(code)} {chr(code)}y." for code in range(0x600)
]


def get_reference_token_ids(tokenizer, texts):
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE_FILE])
def test_token_ids_match_reference_tokenizer(name):
    path = tokenizer_path(name)
    tokenizer = Tokenizer.from_file(path)
    encoder = Encoder(bpe.load_vocabulary(path), False)

    def assert_ids_match(texts):
        assert encoder(pa.array(texts))[0].to_pylist() == get_reference_token_ids(
            tokenizer, texts
        )

    assert_ids_match(LOW_CODE_POINT_TEXTS)
    settings(deadline=None, derandomize=True, database=None)(
        given(TEXT_BATCHES)(assert_ids_match)
    )()


def test_token_counts_match_sentencepiece():
    path = tokenizer_path(PIECE_BPE)
    model = SentencePieceProcessor(model_file=path)
    counter = load_token_counter(path)

    def assert_counts_match(texts):
        counts = counter(pa.array([text and f" {text}" for text in texts]))[0]
        assert counts.to_pylist() == [*map(len, model.encode(texts))]

    assert_counts_match(
        LOW_CODE_POINT_TEXTS
        + [" " * n_spaces + suffix for n_spaces in range(300) for suffix in ("", "a")]
    )
    settings(deadline=None, derandomize=True, database=None)(
        given(TEXT_BATCHES)(assert_counts_match)
    )()


@pytest.mark.parametrize(
    ("name", "packed"), [(WORD_BPE, True), (WORD_BPE, False), (BYTE_BPE_FILE, False)]
)
def test_encodes_and_decodes_edge_case_texts(spark, monkeypatch, name, packed):
    monkeypatch.setattr(batches, "SLICE_BYTES", 100)
    path = tokenizer_path(name)
    texts = EDGE_CASE_TEXTS + LONG_TEXTS
    encoded_df = bpe.encode(documents(spark, texts), path, packed=packed)
    decoded_df = bpe.decode(encoded_df, path, keep=encoded_df.columns)
    assert "Exchange" not in get_physical_plan(decoded_df)

    tokenizer = Tokenizer.from_file(path)
    rows = sorted(decoded_df.collect())
    for row, ids in zip(rows, get_reference_token_ids(tokenizer, texts), strict=True):
        assert row.token_ids == (struct.pack(f"<{len(ids)}I", *ids) if packed else ids)
        assert (row.n_tokens, row.text) == (len(ids), tokenizer.decode(ids, False))
    if name == BYTE_BPE_FILE:
        assert [row.text for row in rows] == [text or "" for text in texts]


def test_counts_tokens_in_edge_case_texts(spark):
    path = tokenizer_path(PIECE_BPE)
    texts = EDGE_CASE_TEXTS + LONG_TEXTS
    expected = SentencePieceProcessor(model_file=path).encode(
        [text or "" for text in texts]
    )
    assert collect_sorted_rows(count_tokens(documents(spark, texts), path)) == [
        *enumerate(map(len, expected))
    ]


@pytest.mark.parametrize(
    ("operator", "name"), [(bpe.encode, WORD_BPE), (count_tokens, PIECE_BPE)]
)
def test_handles_duplicates_conflicting_columns_invalid_utf8_and_empty_input(
    spark, operator, name
):
    query = "FROM VALUES (1, X'FF'), (1, X'FF'), (NULL, X'EFBFBD') AS t(doc_id, raw)"
    docs = add_conflicting_columns(
        spark.sql(query).selectExpr("doc_id", "string(raw) AS text"), "n_tokens"
    )
    result = operator(
        docs, tokenizer_path(name), ["doc_id", "n_tokens", "values", "a.b c"]
    )
    (_, *replacement_values), *invalid_utf8_rows = collect_sorted_rows(result)
    assert invalid_utf8_rows == [(1, *replacement_values)] * 2
    assert replacement_values[:2] == ["values", "a.b c"] and replacement_values[-1] > 0
    assert operator(documents(spark, []), tokenizer_path(name)).isEmpty()


def test_decode_skips_unknown_ids(spark):
    path = tokenizer_path(WORD_BPE)
    query = "FROM VALUES (1, array(320, -4, NULL, 99999, 321)), (2, NULL) AS t(doc_id, token_ids)"
    assert collect_sorted_rows(bpe.decode(spark.sql(query), path)) == [
        (1, "a</w> b</w>"),
        (2, ""),
    ]


def test_rejects_unsupported_tokenizer(tmp_path):
    spec = json.loads(Path(tokenizer_path(BYTE_BPE_FILE)).read_text())
    spec["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "whole_lines.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="reach across words"):
        bpe.load_vocabulary(str(tmp_path / "whole_lines.json"))


def test_sample_corpus_digests_match_reference_tokenizer(spark, medium_dir, corpus_sql):
    doc_ids, texts = zip(*corpus_sql("SELECT doc_id, text FROM documents"))
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_BPE))
    expected = [
        (
            doc_id,
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            sha256(tokenizer.decode(ids, False).encode()).hexdigest(),
        )
        for doc_id, ids in zip(doc_ids, get_reference_token_ids(tokenizer, texts))
    ]
    assert collect_sorted_rows(queries.encoding_digests(spark, medium_dir)) == expected


def test_sample_corpus_token_lengths_match_sentencepiece(spark, medium_dir, corpus_sql):
    doc_ids, texts = zip(*corpus_sql("SELECT doc_id, text FROM documents"))
    model = SentencePieceProcessor(model_file=tokenizer_path(PIECE_BPE))
    expected = [
        (doc_id, len(text.encode()), len(ids), len(ids) > 4096)
        for doc_id, text, ids in zip(doc_ids, texts, model.encode(list(texts)))
    ]
    assert collect_sorted_rows(queries.token_lengths(spark, medium_dir)) == expected
