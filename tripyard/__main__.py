"""Entry point for ``python -m tripyard`` and ``spark-submit``."""

import sys

from tripyard.cli import main

sys.exit(main())
