"""CLI entry point for `python -m plaintscope` and `spark-submit plaintscope/__main__.py`."""

import sys

from plaintscope.cli import main

if __name__ == "__main__":
    sys.exit(main())
