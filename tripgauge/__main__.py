"""Entry point for ``python -m tripgauge`` and ``spark-submit``."""

import sys

from tripgauge.cli import main

sys.exit(main())
