"""Entry point for ``python -m outskirts`` and for ``spark-submit``."""

import sys

from outskirts.cli import main

if __name__ == "__main__":
    sys.exit(main())
