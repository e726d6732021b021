"""Entry point for ``python -m feedsieve`` and ``spark-submit``."""

import sys

from feedsieve.cli import main

if __name__ == "__main__":
    sys.exit(main())
