"""Entry point for ``python -m lakeferry`` and for ``spark-submit``."""

import sys

from lakeferry.cli import main

sys.exit(main())
