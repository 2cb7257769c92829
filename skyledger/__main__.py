"""CLI entry point. Run ``python -m skyledger --help``, or pass this file to ``spark-submit``."""

import sys

from skyledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
