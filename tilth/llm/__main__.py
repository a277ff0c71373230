"""Command-line entry point: ``python -m tilth.llm <job> <data_dir> <output>``."""

import argparse
from collections.abc import Sequence

from tilth.llm import queries
from tilth.session import start_session

JOBS = {
    job.__name__: job
    for job in (
        queries.page_articles,
        queries.document_languages,
        queries.quality_scores,
        queries.document_licences,
        queries.exact_copies,
        queries.near_copies,
        queries.repeated_passages,
        queries.benchmark_leaks,
        queries.formatted_conversations,
        queries.document_tokens,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tilth.llm",
        description="Apply a text operator to a data folder, and write its result as Parquet.",
        epilog="\n".join(f"{name:25}{job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of those listed below"
    )
    parser.add_argument("data_dir", help="the folder of input tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](start_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
