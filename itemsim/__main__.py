"""Entry point for `python -m itemsim` and for spark-submit."""

import sys

from itemsim.cli import main

if __name__ == "__main__":
    sys.exit(main())
