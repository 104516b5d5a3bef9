"""CLI entry point for `python -m txmart` and spark-submit."""

import sys

from txmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
