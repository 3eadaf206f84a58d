"""Entry point for ``python -m mensario`` and for ``spark-submit``."""

import sys

from mensario.cli import main

if __name__ == "__main__":
    sys.exit(main())
