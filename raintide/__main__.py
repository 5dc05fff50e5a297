"""CLI entry point for ``python -m raintide`` and ``spark-submit``."""

import sys

from raintide.cli import main

sys.exit(main())
