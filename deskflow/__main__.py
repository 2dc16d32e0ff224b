"""Entry point for ``python -m deskflow`` and ``spark-submit``."""

import sys

from deskflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
