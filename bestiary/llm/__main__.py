"""Command-line interface for the corpus jobs: ``python -m bestiary.llm <job> --source ...``."""

from bestiary.cli import main
from bestiary.llm import queries

JOBS = [
    queries.token_counts,
    queries.packed_pieces,
    queries.benchmark_overlap,
    queries.url_verdicts,
    queries.language_model_scores,
    queries.near_duplicate_groups,
    queries.quality_scores,
    queries.language_predictions,
    queries.repeated_passages,
    queries.nearest_vectors,
]

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
