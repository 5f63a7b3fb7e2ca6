"""CLI entry point for ``python -m tripmart``."""

import sys

from tripmart.cli import main

sys.exit(main())
