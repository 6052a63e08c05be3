"""CLI entry point for ``python -m cellarwork`` and ``spark-submit``."""

import sys

from cellarwork.cli import main

if __name__ == "__main__":
    sys.exit(main())
