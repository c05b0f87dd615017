"""The command line: ``python -m cardwright.llm JOB --input FOLDER [--output FOLDER]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from cardwright.llm import queries
from cardwright.session import build_session

JOBS = {
    name: job
    for name, job in inspect.getmembers(queries, inspect.isfunction)
    if job.__module__ == queries.__name__
    and "input_dir" in inspect.signature(job).parameters
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and write its result as Parquet or show its first rows."""
    parser = argparse.ArgumentParser(
        prog="cardwright.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--input",
            dest="input_dir",
            required=True,
            help="the folder of the corpus tables",
        )
        subparser.add_argument("--output", help="a new folder for the result")
        if "token_dir" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--token-dir", required=True, help="a new folder for the token files"
            )
    args = vars(parser.parse_args(argv))
    job = JOBS[args.pop("job")]
    output_dir = args.pop("output")
    result_df = job(build_session(), **args)
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(truncate=False)


if __name__ == "__main__":
    main()
