"""CLI entry point for ``python -m foldwise`` and ``spark-submit``."""

import sys

from foldwise.cli import main

if __name__ == "__main__":
    sys.exit(main())
