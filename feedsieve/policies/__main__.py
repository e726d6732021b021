"""Entry point for ``python -m feedsieve.policies`` and ``spark-submit``."""

import sys

from feedsieve.policies.cli import main

if __name__ == "__main__":
    sys.exit(main())
