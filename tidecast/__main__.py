"""Entry point for ``python -m tidecast`` and application file for ``spark-submit``."""

import sys

from tidecast.cli import main

sys.exit(main())
