"""Run a predefined corpus job: ``python -m freshjoin.llm.queries JOB DATA_DIR``."""

from freshjoin.llm import queries
from freshjoin.queries.__main__ import main

if __name__ == "__main__":
    main(package=queries)
