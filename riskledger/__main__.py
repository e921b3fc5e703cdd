"""Command-line entry point: ``python -m riskledger --help``."""

import sys

from riskledger.cli import main

sys.exit(main())
