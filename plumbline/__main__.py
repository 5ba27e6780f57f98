"""CLI entry point for `python -m plumbline` and `spark-submit`."""

import sys

from plumbline.cli import main

sys.exit(main())
