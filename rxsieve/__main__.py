"""Entry point for ``python -m rxsieve`` and ``spark-submit``."""

import sys

from rxsieve.cli import main

if __name__ == "__main__":
    sys.exit(main())
