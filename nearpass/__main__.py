"""CLI entry point for ``python -m nearpass`` and ``spark-submit nearpass/__main__.py``."""

import sys

from nearpass.cli import main

if __name__ == "__main__":
    sys.exit(main())
