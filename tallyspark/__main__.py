"""Entry point for `python -m tallyspark` and spark-submit."""

import sys

from tallyspark.cli import main

if __name__ == "__main__":
    sys.exit(main())
