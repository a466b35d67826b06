"""`python -m kioskflow.llm JOB DATA` runs a corpus job."""

from kioskflow.cli import main
from kioskflow.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
