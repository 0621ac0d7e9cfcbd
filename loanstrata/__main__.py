"""CLI entry point. Run with `python -m loanstrata`, or pass this file to `spark-submit`."""

import sys

from loanstrata.cli import main

sys.exit(main())
