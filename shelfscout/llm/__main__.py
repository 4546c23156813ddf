"""Command-line entry point for the corpus jobs: ``python -m shelfscout.llm --help``."""

from __future__ import annotations

from collections.abc import Sequence

from shelfscout.cli import run_jobs
from shelfscout.llm import jobs

JOBS = (
    jobs.url_verdicts,
    jobs.quality_scores,
    jobs.language_model_scores,
    jobs.near_duplicate_texts,
    jobs.near_duplicate_embeddings,
    jobs.nearest_embeddings,
    jobs.source_mix,
    jobs.chat_perspectives,
    jobs.packed_sequences,
    jobs.training_sequences,
    jobs.stored_token_ids,
)


def main(argv: Sequence[str] | None = None) -> None:
    run_jobs(
        "shelfscout.llm",
        "Prepare a corpus for training language models, on Spark.",
        JOBS,
        argv,
    )


if __name__ == "__main__":
    main()
