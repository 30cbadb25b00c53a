"""Entry point for `python -m hydrolake` and `spark-submit`."""

import sys

from hydrolake.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
