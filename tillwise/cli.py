"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from tillwise import plans
from tillwise.session import build_session
from tillwise.sources.sinks import write_table
from tillwise.workspace import discard_scratch

Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    """Return the public functions in :mod:`tillwise.plans` that take ``spark`` and ``data_dir``."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public = function.__module__ == module_info.name and not name.startswith(
                "_"
            )
            if is_public and list(_get_parameters(function))[:2] == [
                "spark",
                "data_dir",
            ]:
                jobs[name] = function
    return dict(sorted(jobs.items()))


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run one job, writing its result under ``--output-dir`` or else showing its first rows."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillwise").setLevel(logging.INFO)
    jobs = jobs or find_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    name = options.pop("job")
    output_dir = options.pop("output_dir")
    job = jobs[name]
    spark = build_session(f"tillwise {name}")
    try:
        if output_dir is None:
            job(spark, **options).show(truncate=False)
        elif "output_dir" in _get_parameters(job):
            job(spark, output_dir=output_dir, **options)
        else:
            write_table(job(spark, **options), f"{output_dir}/{name}")
    finally:
        discard_scratch()


def _get_parameters(job: Job) -> Mapping[str, inspect.Parameter]:
    return inspect.signature(job).parameters


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tillwise", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="the folder of tables")
        subparser.add_argument("--output-dir", help="the folder to write to")
        for parameter in _get_parameters(job).values():
            if parameter.name not in ("spark", "data_dir", "output_dir"):
                subparser.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    default=argparse.SUPPRESS,
                    help=f"default: {parameter.default}",
                    **_get_argparse_kwargs(parameter.annotation),
                )
    return parser


def _get_argparse_kwargs(annotation: object) -> dict[str, object]:
    """Map a type annotation to ``add_argument`` keyword arguments."""
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin is UnionType:
        return _get_argparse_kwargs(type_args[0])
    if origin is Mapping:
        return {"nargs": "+", "metavar": "COLUMN=VALUE", "action": _CollectMembers}
    if origin is not None:
        return {
            "nargs": len(type_args) if origin is tuple else "*",
            "type": type_args[0],
        }
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {
        "type": {date: date.fromisoformat, datetime: _instant}.get(
            annotation, annotation
        )
    }


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


class _CollectMembers(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        values_by_column = vars(namespace).setdefault(self.dest, {})
        for pair in values:
            column, separator, value = pair.partition("=")
            if not separator:
                parser.error(f"{option_string} expects COLUMN=VALUE, not {pair!r}")
            values_by_column.setdefault(column, []).append(value)
