"""Run a job from the command line: ``python -m aerotally.llm <job> <corpus folder> <output folder>``."""

from aerotally.__main__ import main
from aerotally.llm import jobs

JOBS = (
    jobs.rate_toxicity,
    jobs.rate_quality,
    jobs.group_near_duplicates,
    jobs.flag_benchmark_leaks,
    jobs.scan_secrets,
    jobs.round_trip_pieces,
    jobs.shard_documents,
    jobs.find_nearest_vectors,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
