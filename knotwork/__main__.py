"""CLI entry point. Run with `python -m knotwork`, or pass this file to spark-submit."""

import sys

from knotwork.cli import main

if __name__ == "__main__":
    sys.exit(main())
