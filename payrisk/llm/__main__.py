"""Run a text job from the command line: ``python -m payrisk.llm <job> --data-dir ...``."""

import sys

from payrisk.cli import main
from payrisk.llm.jobs import JOBS

if __name__ == "__main__":
    sys.exit(main(jobs={job.__name__: job for job in JOBS}))
