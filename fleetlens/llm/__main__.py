"""Command-line entry point for the corpus jobs."""

from fleetlens.cli import main
from fleetlens.llm import jobs

JOBS = (
    jobs.document_languages,
    jobs.quality_scores,
    jobs.toxicity_scores,
    jobs.exact_duplicates,
    jobs.simhash_duplicates,
    jobs.embedding_duplicates,
    jobs.source_mix,
    jobs.token_digests,
    jobs.document_shards,
    jobs.chat_records,
    jobs.shared_prefixes,
    jobs.strongest_phrases,
    jobs.repeated_passages,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
