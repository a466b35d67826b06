"""Run a job from the command line. A job's keyword-only parameters are exposed as options."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from kioskflow.periods import Period
from kioskflow.plans.registry import JOBS
from kioskflow.session import build_session

PREVIEW_ROWS = 40

SOURCE_HELP = (
    "the folder of the input tables; retail and dispatch jobs other than streams also take "
    "[normalised:][catalog:]NAME[,ledger=STORE][,prices=STORE]"
)

PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Period: Period.fromisoformat,
}


def _argparse_options_for(annotation: Any) -> dict[str, Any]:
    """Return the `add_argument` options for a parameter with the given type annotation."""
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(annotation) is UnionType:
        (inner_type,) = set(get_args(annotation)) - {NoneType}
        return _argparse_options_for(inner_type)
    if get_origin(annotation) is Sequence:
        return {"nargs": "+", **_argparse_options_for(*get_args(annotation))}
    return {"type": PARSERS.get(annotation, annotation)}


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, param in inspect.signature(job).parameters.items():
        if param.kind is param.KEYWORD_ONLY:
            defaults = (
                param.default if isinstance(param.default, tuple) else [param.default]
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                default=param.default,
                help=f"default: {' '.join(map(str, defaults)) or None}",
                **_argparse_options_for(param.annotation),
            )


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kioskflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("data_dir", help=SOURCE_HELP)
        subparser.add_argument(
            "--output", help="a new folder for the result; default: a preview"
        )
        subparser.add_argument(
            "--format", choices=["parquet", "orc", "csv", "json"], default="parquet"
        )
        _add_job_arguments(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    name, data_dir, output, file_format = (
        options.pop(key) for key in ("job", "data_dir", "output", "format")
    )
    result_df = jobs[name](build_session(f"kioskflow {name}"), data_dir, **options)
    if output is None:
        result_df.show(PREVIEW_ROWS)
    else:
        result_df.write.format(file_format).option("header", True).save(output)
