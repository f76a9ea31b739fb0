"""Entry point for ``python -m deedbook`` and for ``spark-submit``."""

import sys

from deedbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
