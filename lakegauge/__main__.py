"""Entry point for ``python -m lakegauge`` and for ``spark-submit``."""

import sys

from lakegauge.cli import main

if __name__ == "__main__":
    sys.exit(main())
