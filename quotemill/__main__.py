"""Run as ``python -m quotemill``, or pass this file to ``spark-submit``."""

import sys

from quotemill.cli import main

sys.exit(main())
