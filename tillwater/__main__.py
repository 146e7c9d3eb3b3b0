"""Entry point for ``python -m tillwater`` and ``spark-submit``."""

import sys

from tillwater.cli import main

if __name__ == "__main__":
    sys.exit(main())
