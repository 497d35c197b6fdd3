"""Entry point for ``python -m subtally`` and ``spark-submit``."""

import sys

from subtally.cli import main

if __name__ == "__main__":
    sys.exit(main())
