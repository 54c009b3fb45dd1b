"""Command-line interface: one subcommand per job in ``cropmart.plans``, with the job's parameters as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path
from types import ModuleType, NoneType, UnionType
from typing import Any

from pyspark.sql import DataFrame

from cropmart.domain import Region
from cropmart.plans import (
    audits,
    backfills,
    feeds,
    ingest,
    insights,
    loading,
    questions,
    service,
    serving,
)
from cropmart.session import build_session

JOB_MODULES = (
    ingest,
    feeds,
    loading,
    serving,
    audits,
    insights,
    questions,
    service,
    backfills,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return all runnable jobs, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def _json_file(path: str) -> dict[str, str]:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _region_file(path: str) -> Region:
    return Region.from_json(Path(path).read_text(encoding="utf-8"))


def _option_for(annotation: Any) -> dict[str, Any] | None:
    """Return the argparse settings for a type annotation, or None if the parameter can only be passed from Python."""
    if isinstance(annotation, UnionType):
        (annotation,) = set(typing.get_args(annotation)) - {NoneType}
    if annotation is bool:
        return {"action": "store_true"}
    if annotation in (str, int, float):
        return {"type": annotation}
    if annotation == tuple[int, int]:
        return {"type": int, "nargs": 2, "metavar": ("FIRST", "LAST")}
    if annotation == Mapping[str, str]:
        return {"type": _json_file, "metavar": "JSON_FILE"}
    if annotation is Region:
        return {"type": _region_file, "metavar": "JSON_FILE"}
    return None


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES, program: str = "cropmart"
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=program, description="Run one job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "input_dir", help="a folder of <table>.parquet tables, or a warehouse"
        )
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to show (default: 20)",
        )
        hints = typing.get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if option := _option_for(hints[parameter.name]):
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    required=required,
                    default=argparse.SUPPRESS,
                    help=(
                        None
                        if required or parameter.default is None
                        else f"default: {parameter.default}"
                    ),
                    **option,
                )
    return parser


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[ModuleType] = JOB_MODULES,
    program: str = "cropmart",
) -> None:
    args = vars(build_parser(modules, program).parse_args(argv))
    job = discover_jobs(modules)[args.pop("job")]
    output = args.pop("output")
    num_rows = args.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cropmart").setLevel(logging.INFO)
    result = job(build_session(), **args)
    if output:
        result.write.parquet(output)
    else:
        result.show(num_rows, truncate=60)
