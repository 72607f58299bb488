"""CLI entry point for the corpus jobs: `python -m reelmart.llm JOB DATA_DIR`."""

import sys

from reelmart.catalog import jobs_of
from reelmart.cli import main

sys.exit(main(jobs=jobs_of("llm")))
