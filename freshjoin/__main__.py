"""CLI entry point: ``python -m freshjoin`` or ``spark-submit freshjoin/__main__.py``."""

import sys

from freshjoin.cli import main

if __name__ == "__main__":
    sys.exit(main())
