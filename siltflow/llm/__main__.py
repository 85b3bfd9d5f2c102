"""Run one of the built-in jobs on a corpus and write its result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from siltflow.llm import jobs
from siltflow.runtime.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.predicted_languages,
        jobs.near_copy_groups,
        jobs.personal_data_spans,
        jobs.rule_verdicts,
        jobs.compression_quality,
        jobs.training_mix,
        jobs.piece_ids,
        jobs.shard_documents,
        jobs.formatted_chats,
        jobs.nearest_embeddings,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    summaries = "\n".join(
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        "siltflow.llm",
        description=__doc__,
        epilog=f"jobs:\n{summaries}",
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument(
        "--corpus", required=True, help="the folder of the corpus's Parquet tables"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](
        SparkSession.getActiveSession() or build_session(), args.corpus
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
