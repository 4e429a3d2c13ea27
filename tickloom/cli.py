"""Command-line interface: `python -m tickloom JOB DATA_DIR [option=value ...]`."""

from __future__ import annotations

import argparse
import inspect
import json
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

from tickloom import plans, streaming
from tickloom.session import build_session

Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    """Return the public functions in `plans` and `streaming` that require only `spark` and `data_dir`, by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                if (
                    function.__module__ == module_info.name
                    and not name.startswith("_")
                    and _is_job(function)
                ):
                    jobs[name] = function
    return jobs


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [
        p.name for p in parameters if p.default is p.empty and p.kind != p.VAR_KEYWORD
    ] == ["spark", "data_dir"]


def _option(text: str) -> tuple[str, object]:
    """Parse `name=value`, decoding the value as JSON and falling back to a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(
            f"an option looks like name=value, not {text!r}"
        )
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickloom", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        parameters = inspect.signature(job).parameters.values()
        defaults = " ".join(
            f"{p.name}={json.dumps(p.default)}"
            for p in parameters
            if p.default is not p.empty
        )
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "options", nargs="*", type=_option, metavar="option=value", help=defaults
        )
        subparser.add_argument(
            "--export",
            metavar="FOLDER",
            help="write the result as Parquet to this new folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="otherwise print its first N rows",
        )
        subparser.set_defaults(job=job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run one of `jobs` (default: the price analytics jobs) and print or export its result."""
    args = _build_parser(jobs or find_jobs()).parse_args(argv)
    result_df = args.job(build_session(), args.data_dir, **dict(args.options))
    if args.export:
        result_df.write.parquet(args.export)
    else:
        result_df.show(args.show, truncate=False)
