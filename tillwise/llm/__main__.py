"""Run a corpus job from the command line: ``python -m tillwise.llm JOB DATA_DIR``."""

from tillwise.cli import main
from tillwise.llm import jobs

JOBS = (
    jobs.benchmark_leaks,
    jobs.chat_examples,
    jobs.document_shards,
    jobs.embedding_duplicates,
    jobs.pages_without_boilerplate,
    jobs.repeated_passages,
    jobs.secrets_found,
    jobs.simhash_duplicates,
    jobs.source_mix,
    jobs.toxicity_scores,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
