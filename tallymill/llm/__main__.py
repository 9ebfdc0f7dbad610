"""Run a corpus job from the command line."""

from tallymill.cli import main
from tallymill.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
