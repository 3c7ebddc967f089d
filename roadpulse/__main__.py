"""Entry point for ``python -m roadpulse`` and ``spark-submit``."""

import sys

from roadpulse.cli import main

if __name__ == "__main__":
    sys.exit(main())
