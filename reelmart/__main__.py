"""Entry point for `python -m reelmart`."""

from reelmart.cli import main

raise SystemExit(main())
