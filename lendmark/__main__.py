"""Entry point for ``python -m lendmark`` and spark-submit."""

import sys

from lendmark.cli import main

if __name__ == "__main__":
    sys.exit(main())
