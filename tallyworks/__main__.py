"""Entry point for ``python -m tallyworks`` and for spark-submit."""

import sys

from tallyworks.cli import main

if __name__ == "__main__":
    sys.exit(main())
