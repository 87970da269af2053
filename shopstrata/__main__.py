"""CLI entry point for ``python -m shopstrata`` and spark-submit."""

import sys

from shopstrata.cli import main

if __name__ == "__main__":
    sys.exit(main())
