"""Command-line interface with one subcommand per job and one argument per job parameter."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from importlib import import_module
from pkgutil import iter_modules
from types import UnionType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from mandicast import plans, streaming
from mandicast.operators.forecasting import Settings
from mandicast.session import build_session

Job = Callable[..., DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line and show or save its result."""
    options = vars(build_parser().parse_args(argv))
    job, master, output_path = (
        options.pop(name) for name in ("job", "master", "result")
    )
    result_df = job(build_session(master), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)


def get_all_jobs() -> dict[str, Job]:
    """Return the jobs registered in ``JOBS`` by the ``plans`` and ``streaming`` modules, keyed by name."""
    modules = (
        import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in iter_modules(package.__path__)
    )
    return {
        job.__name__: job for module in modules for job in getattr(module, "JOBS", ())
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, deriving subcommands, options and help from job signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog="mandicast", description="Run a crop price or weather job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in get_all_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(job=job)
        type_hints = get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter, type_hints[parameter.name])
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--result", help="save the result as Parquet in this new folder"
        )
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, type_hint: object
) -> None:
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
        return
    type_hint = (
        get_args(type_hint)[0] if isinstance(type_hint, UnionType) else type_hint
    )
    if type_hint is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(type_hint) is Sequence:
        kwargs = {"type": _get_argument_converter(get_args(type_hint)[0]), "nargs": "*"}
    else:
        kwargs = {"type": _get_argument_converter(get_origin(type_hint) or type_hint)}
    flag = "--" + parameter.name.replace("_", "-")
    parser.add_argument(
        flag, default=parameter.default, help="default: %(default)s", **kwargs
    )


def _get_argument_converter(kind: type) -> Callable[[str], object]:
    converters = {
        date: date.fromisoformat,
        datetime: _moment,
        Mapping: json.loads,
        Settings: Settings.parse,
    }
    return converters.get(kind, kind)


def _moment(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
