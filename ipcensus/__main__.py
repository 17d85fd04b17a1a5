"""CLI entry point: ``python -m ipcensus --help``."""

import sys

from ipcensus.cli import main

sys.exit(main())
