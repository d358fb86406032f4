"""Entry point for ``python -m cabtrail``."""

import sys

from cabtrail.cli import main

sys.exit(main())
