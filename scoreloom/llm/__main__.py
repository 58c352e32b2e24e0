"""Command-line interface: ``python -m scoreloom.llm JOB --data TABLES --output OUT``."""

import argparse

from pyspark.sql import SparkSession

from scoreloom.llm import jobs
from scoreloom.session import build_session

JOBS = {
    "toxicity_scores": jobs.toxicity_scores,
    "quality_scores": jobs.quality_scores,
    "quality_verdicts": jobs.quality_verdicts,
    "page_texts": jobs.page_texts,
    "deduplicated_lines": jobs.deduplicated_lines,
    "simhash_groups": jobs.simhash_groups,
    "benchmark_overlap": jobs.benchmark_overlap,
    "byte_pair_round_trip": jobs.byte_pair_round_trip,
    "stored_tokens": jobs.stored_tokens,
    "chat_sequences": jobs.chat_sequences,
    "collapsed_runs": jobs.collapsed_runs,
    "documents_without_loops": jobs.documents_without_loops,
    "conversation_prefixes": jobs.conversation_prefixes,
    "conversation_reuse": jobs.conversation_reuse,
    "longest_conversations": jobs.longest_conversations,
    "shard_places": jobs.shard_places,
}


def main(argv: list[str] | None = None) -> None:
    """Run one job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="scoreloom.llm", description="Prepare training text."
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--data", required=True, help="folder of the corpus's Parquet tables"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the result, as Parquet"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    JOBS[args.job](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
