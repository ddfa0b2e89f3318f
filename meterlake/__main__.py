"""Entry point for ``python -m meterlake``."""

import sys

from meterlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
