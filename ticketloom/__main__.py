"""Entry point for ``python -m ticketloom`` and ``spark-submit``."""

import sys

from ticketloom.cli import main

sys.exit(main())
