"""CLI entry point for ``python -m sparkmart`` and ``spark-submit sparkmart/__main__.py``."""

import sys

from sparkmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
