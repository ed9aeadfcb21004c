"""Locate tokenizer files. They are read on the driver and serialized with the tasks."""

import os

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
WORD_BPE = "word_bpe_49k.json"
PIECE_BPE = "piece_bpe_32k.model"
# Validation text, used at load time to reject tokenizer types that would give incorrect results.
PROBE_TEXT = "  It's  a\tProbe:\r\n\n naïve ﬁne e\u0301 \xa0 1234 日本語 🙂🙂 \U0010fffd\U0010fffd <s> end.  "


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path to ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], filename)
