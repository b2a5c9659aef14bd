"""Command-line interface for the corpus jobs: ``python -m spanledger.llm <job> --sources <folder> [options]``."""

from spanledger.cli import main
from spanledger.llm import queries

_ALL_JOBS = (
    queries.converted_archives,
    queries.url_verdicts,
    queries.page_texts,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.contamination,
    queries.threaded_conversations,
    queries.piece_round_trip,
)

JOBS = {job.__name__: job for job in _ALL_JOBS}

if __name__ == "__main__":
    main(jobs=JOBS)
