"""CLI entry point for ``python -m siltflow`` and ``spark-submit``."""

import sys

from siltflow.cli import main

sys.exit(main())
