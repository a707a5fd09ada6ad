"""Entry point for ``python -m staffgauge`` and spark-submit."""

import sys

from staffgauge.cli import main

if __name__ == "__main__":
    sys.exit(main())
