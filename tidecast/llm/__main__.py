"""Entry point for ``python -m tidecast.llm``, also used as the main file for ``spark-submit``."""

import sys

from tidecast.llm.cli import main

sys.exit(main())
