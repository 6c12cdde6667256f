"""CLI entry point for `python -m spendtrace` and `spark-submit`."""

import sys

from spendtrace.cli import main

if __name__ == "__main__":
    sys.exit(main())
