"""CLI entry point for ``python -m civicspark`` and ``spark-submit``."""

import sys

from civicspark.cli import main

if __name__ == "__main__":
    sys.exit(main())
