"""Run a corpus job from the command line: `python -m watchstats.llm <job> --source <folder>`."""

from __future__ import annotations

from collections.abc import Sequence

from watchstats.__main__ import run_command
from watchstats.llm import jobs

JOBS = (
    jobs.toxicity_scores,
    jobs.quality_scores,
    jobs.host_verdicts,
    jobs.url_verdicts,
    jobs.texts_without_boilerplate,
    jobs.near_duplicate_components,
    jobs.pseudo_likelihoods,
    jobs.nearest_vectors,
    jobs.approximate_neighbours,
    jobs.spelling_groups,
    jobs.periodic_runs,
    jobs.source_mix,
    jobs.token_digests,
)


def main(argv: Sequence[str] | None = None) -> None:
    run_command("watchstats.llm", JOBS, argv)


if __name__ == "__main__":
    main()
