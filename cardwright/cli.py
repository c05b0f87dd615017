"""CLI: ``python -m cardwright JOB --input FOLDER``. A job's keyword-only parameters are exposed as options."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any, get_args, get_origin, get_type_hints

from cardwright.errors import CardwrightError
from cardwright.jobs import Job, discover_jobs
from cardwright.session import build_session
from cardwright.sources.workspace import Workspace


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result."""
    jobs = discover_jobs()
    args = vars(build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cardwright").setLevel(logging.INFO)
    try:
        _run_job(jobs[args["job"]], args)
    except (CardwrightError, FileNotFoundError) as error:
        raise SystemExit(f"{args['job']}: {error}") from error


def _run_job(job: Job, args: Mapping[str, Any]) -> None:
    spark = build_session(args["master"])
    options = {
        name: _resolve_option_value(name, option_type, args)
        for name, option_type in _get_option_types(job).items()
    }
    if _writes_tables(job):
        options["output_dir"] = args["output"]
    result_df = job(
        spark,
        args["input"],
        **{name: value for name, value in options.items() if value is not None},
    )
    if args["output"] and not _writes_tables(job):
        result_df = Workspace(spark, args["input"], args["output"]).write(
            args["job"], result_df
        )
    if args["show"]:
        result_df.show(args["show"], truncate=False)


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cardwright", description="Analyse and maintain card-payment tables."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.partition("\n")[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "--input",
            nargs="+",
            required=True,
            help="folders of tables; the first to have one wins",
        )
        subparser.add_argument(
            "--output", required=_writes_tables(job), help="the folder to write to"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit has set it"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many rows of the result to print"
        )
        for option, option_type in _get_option_types(job).items():
            _add_option(
                subparser,
                option,
                option_type,
                inspect.signature(job).parameters[option].default,
            )
    return parser


def _writes_tables(job: Job) -> bool:
    return "output_dir" in inspect.signature(job).parameters


def _get_option_types(job: Job) -> dict[str, Any]:
    """Return the types of a job's keyword-only parameters."""
    type_hints = get_type_hints(job)
    return {name: type_hints[name] for name in inspect.getfullargspec(job).kwonlyargs}


def _add_option(
    parser: argparse.ArgumentParser, name: str, option_type: Any, default: Any
) -> None:
    flag = f"--{name.replace('_', '-')}"
    if dataclasses.is_dataclass(option_type):
        for field, field_type in get_type_hints(option_type).items():
            _add_option(parser, field, field_type, getattr(default, field))
    elif option_type is bool:
        parser.add_argument(flag, action="store_true")
    else:
        is_list = get_origin(option_type) is Sequence
        value_type = next(iter(get_args(option_type)), option_type)
        parser.add_argument(
            flag,
            type=date.fromisoformat if value_type is date else value_type,
            nargs="+" if is_list else None,
            help=f"default: {' '.join(map(str, default)) if is_list else default}",
        )


def _resolve_option_value(name: str, option_type: Any, args: Mapping[str, Any]) -> Any:
    if dataclasses.is_dataclass(option_type):
        return option_type(
            **{
                field.name: args[field.name]
                for field in dataclasses.fields(option_type)
            }
        )
    return args[name]
