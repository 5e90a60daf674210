"""Entry point for ``python -m rentmart`` and ``spark-submit``."""

import sys

from rentmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
