"""Entry point for ``python -m tallydesk`` and ``spark-submit``."""

import sys

from tallydesk.cli import main

if __name__ == "__main__":
    sys.exit(main())
