"""Command-line interface for the corpus jobs: ``python -m windrow.llm JOB DATA_DIR [options]``."""

import sys

from windrow.cli import main
from windrow.llm import jobs

JOBS = (
    jobs.main_texts,
    jobs.url_verdicts,
    jobs.toxicity_scores,
    jobs.exact_duplicates,
    jobs.near_duplicates,
    jobs.benchmark_contamination,
    jobs.language_model_scores,
    jobs.bpe_round_trip,
)

if __name__ == "__main__":
    sys.exit(main(jobs={job.__name__: job for job in JOBS}))
