"""Entry point for running a job with ``python -m wattmart`` or ``spark-submit``."""

import sys

from wattmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
