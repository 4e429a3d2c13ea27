"""Command-line entry point for the corpus jobs: `python -m tickloom.llm JOB DATA_DIR`."""

from tickloom.cli import main
from tickloom.llm.jobs import JOBS

main(jobs={job.__name__: job for job in JOBS})
