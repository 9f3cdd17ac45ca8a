"""CLI entry point, also used as the application file for spark-submit."""

import sys

from tillworks.cli import main

if __name__ == "__main__":
    sys.exit(main())
