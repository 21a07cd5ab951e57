"""Run ``python -m starloom`` to list or run jobs."""

import sys

from starloom.cli import main

sys.exit(main())
