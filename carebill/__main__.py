"""Entry point for ``python -m carebill`` and ``spark-submit``."""

import sys

from carebill.cli import main

if __name__ == "__main__":
    sys.exit(main())
