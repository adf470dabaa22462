"""CLI entry point for ``python -m oddsmith``."""

import sys

from oddsmith.cli import main

sys.exit(main())
