"""Entry point for ``python -m airtally`` and ``spark-submit``."""

import sys

from airtally.cli import main

sys.exit(main())
