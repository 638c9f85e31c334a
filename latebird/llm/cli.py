"""Command-line interface for the corpus jobs."""

import argparse
import inspect
from collections.abc import Sequence

from latebird.llm import jobs
from latebird.runtime import build_session
from latebird.sources.store import Store

JOBS = {
    job.__name__: job
    for job in (
        jobs.archived_pages,
        jobs.page_texts,
        jobs.quality_scores,
        jobs.near_duplicate_documents,
        jobs.embedding_duplicates,
        jobs.repeated_passages,
        jobs.benchmark_leaks,
        jobs.pseudonymised_documents,
        jobs.document_token_counts,
        jobs.packed_sequences,
    )
}


def build_folder_parser(description: str) -> argparse.ArgumentParser:
    """Build a parser for the data and output folders. Spark settings come from ``spark-submit``."""
    parser = argparse.ArgumentParser(
        description=description, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument("--output", required=True, help="folder for what is written")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a corpus job on its full input table and write the result to OUTPUT/JOB."""
    parser = build_folder_parser(main.__doc__)
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(job)}" for name, job in JOBS.items()
    )
    args = parser.parse_args(argv)

    store = Store(build_session(), args.output)
    job = JOBS[args.job]
    if "output_dir" in inspect.signature(job).parameters:
        with store.new_version(f"{args.job}_files") as version_dir:
            result = job(store.spark, args.data, output_dir=version_dir)
    else:
        result = job(store.spark, args.data)
    row_count = store.write(args.job, result).count()
    print(f"{row_count} rows written to {store.current(args.job)}")
