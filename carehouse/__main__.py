"""Entry point for `python -m carehouse` and for spark-submit."""

import sys

from carehouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
