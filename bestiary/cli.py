"""Command-line interface: ``bestiary <job> --source ...``. Options are derived from each job's signature."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from types import NoneType, UnionType
from typing import get_args, get_origin

from bestiary.jobs import JOBS, Job
from bestiary.session import build_session

_PARSERS = {str: str, int: int, date: date.fromisoformat}

# Help text for common options. Job-specific options are documented in the job's docstring.
_HELP = {
    "source": "where the input tables are: a folder, catalog:<namespace>, or csv:<folder> for a delivery",
    "target": "the folder for the job's tables; a later run with the same one replaces or continues them",
    "namespace": "the catalog database to register in; without it, one named after the target",
    "every": "keep running, with a batch at this interval, such as '1 minute'",
    "hour": "an ISO 8601 time in the hour; UTC unless it has an offset",
}


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    result_dir = options.pop("save_result")
    show_rows = options.pop("show")
    expect_empty = options.pop("expect_empty")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    result_df = job(build_session(), **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    elif show_rows:
        result_df.show(show_rows)
    if expect_empty and not result_df.isEmpty():
        raise SystemExit(f"{job.__name__} has findings")


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "bestiary", description="Load, refresh, check and analyse a creature catalogue."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_job_arguments(subparser, job)
        subparser.add_argument(
            "--save-result",
            metavar="FOLDER",
            help="write the result to a new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="or print some of it (default 20)",
        )
        subparser.add_argument(
            "--expect-empty",
            action="store_true",
            help="fail if it has rows, to gate on a check",
        )
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add an option for each job parameter of a supported type, skipping the session and rule objects."""
    for name, parameter in inspect.signature(job).parameters.items():
        flag, param_type = f"--{name.replace('_', '-')}", parameter.annotation
        if isinstance(param_type, UnionType):
            param_type = [
                member for member in get_args(param_type) if member is not NoneType
            ][-1]
        if param_type is bool:
            parser.add_argument(flag, action="store_true")
        elif get_origin(param_type) is Sequence:
            parser.add_argument(flag, type=_PARSERS[get_args(param_type)[0]], nargs="+")
        elif param_type in _PARSERS and parameter.default is parameter.empty:
            parser.add_argument(
                flag, type=_PARSERS[param_type], required=True, help=_HELP.get(name)
            )
        elif param_type in _PARSERS:
            help_text = (
                _HELP.get(name) if parameter.default is None else "default: %(default)s"
            )
            parser.add_argument(
                flag,
                type=_PARSERS[param_type],
                default=parameter.default,
                help=help_text,
            )
