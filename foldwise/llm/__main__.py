"""Entry point for running the corpus CLI with ``python -m foldwise.llm`` or ``spark-submit``."""

import sys

from foldwise.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
