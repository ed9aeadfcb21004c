"""Count SentencePiece BPE tokens without materializing token ids.

Each task stores its distinct pre-tokens as ragged arrays and applies vectorized merges across them
(:mod:`foldwise.llm.kernels.ragged`). The sentencepiece library is only used to load and validate
the model. No shuffle is required.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, when
from sentencepiece import SentencePieceProcessor

from foldwise.llm.kernels.ragged import SPACE_MARK, TokenCounter
from foldwise.llm.tasks import map_column
from foldwise.llm.text import sanitize_utf8
from foldwise.llm.tokenizer_files import PROBE_TEXT


def load_token_counter(model_path: str) -> TokenCounter:
    """Load a BPE model with byte fallback and no text normalization; reject other model types."""
    model = SentencePieceProcessor(model_file=model_path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    normal_ids = [
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    ]
    scores = {model.id_to_piece(i): model.get_score(i) for i in normal_ids}
    counter = TokenCounter(scores)
    if (
        any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in scores)
        or model.normalize(PROBE_TEXT) != f" {PROBE_TEXT}".replace(" ", SPACE_MARK)
        or counter(pa.array([f" {PROBE_TEXT}"]))[0].to_pylist()
        != [len(model.encode(PROBE_TEXT))]
    ):
        raise ValueError(
            f"{model_path} is no word-wise BPE with byte fallback on unchanged text"
        )
    return counter


def count_tokens(
    docs: DataFrame, model_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns plus ``n_tokens``, the token count of the full ``text``.

    BOS and EOS tokens are not counted, and their literal strings are tokenized as ordinary text.
    Null or empty text has zero tokens, and invalid UTF-8 is read as U+FFFD. Duplicate rows are
    preserved. A ``keep`` column named ``n_tokens`` is replaced.
    """
    # Prepend a space to match the SentencePiece dummy prefix.
    prefix = when(col("text") != "", " ").otherwise("")
    counter = load_token_counter(model_path)
    return map_column(
        docs, concat(prefix, sanitize_utf8("text")), counter, "n_tokens BIGINT", keep
    )
