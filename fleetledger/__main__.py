"""Entry point for ``python -m fleetledger``. This file can also be passed to spark-submit."""

import sys

from fleetledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
