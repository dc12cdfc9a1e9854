"""Command-line interface: ``python -m needmap JOB --data DIR --out DIR [--set NAME=VALUE ...]``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable, Sequence
from functools import cache
from typing import Any

import yaml
from pyspark.sql import DataFrame

from needmap import plans
from needmap.errors import NeedmapError, SpecificationError
from needmap.session import build_session
from needmap.sources.workspace import Workspace
from needmap.specs import IndexSpec

# These jobs default to strict mode on the command line, so a validation failure produces a non-zero exit code.
VALIDATION_JOBS = (
    "ingest_all_sources",
    "ingest_stat_cubes",
    "revalidate_current_files",
)


@cache
def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: public ``needmap.plans`` functions whose first parameters are ``spark, data_dir``."""
    module_names = [
        module.name
        for module in pkgutil.iter_modules(plans.__path__)
        if module.name != "inputs"
    ]
    return {
        name: function
        for module in (
            importlib.import_module(f"{plans.__name__}.{name}") for name in module_names
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and publish its result as ``results/<job>``. Return 1 if the job or a strict check fails."""
    args = _build_parser().parse_args(argv)
    job = jobs()[args.job]
    try:
        options = _parse_job_options(job, args.set, args.out)
        spark = build_session(args.master)
        workspace = Workspace(spark, args.out)
        table_name = f"results/{args.job}"
        workspace.publish(table_name, job(spark, args.data, **options), args.format)
    except NeedmapError as error:
        print(error, file=sys.stderr)
        return 1
    print(workspace.current(table_name).path)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    job_list = "\n".join(
        f"  {name:28}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in sorted(jobs().items())
    )
    parser = argparse.ArgumentParser(
        prog="needmap",
        epilog=f"jobs:\n{job_list}".replace("``", ""),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=sorted(jobs()), metavar="JOB")
    parser.add_argument("--data", required=True, help="the folder of input tables")
    parser.add_argument("--out", required=True, help="the folder to publish to")
    parser.add_argument(
        "--format",
        choices=["parquet", "csv", "json"],
        default="parquet",
        help="of the result",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job option, in YAML",
    )
    return parser


def _parse_job_options(
    job: Callable, assignments: Sequence[str], out_dir: str
) -> dict[str, Any]:
    """Parse ``NAME=VALUE`` pairs into the job's keyword arguments. An ``IndexSpec`` is given as a YAML file path."""
    parameters = inspect.signature(job).parameters
    defaults = {
        name: param.default
        for name, param in parameters.items()
        if param.kind is param.KEYWORD_ONLY
    }
    options = {"out_dir": out_dir} if "out_dir" in parameters else {}
    if job.__name__ in VALIDATION_JOBS:
        options["strict"] = True
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in defaults:
            raise SpecificationError(
                f"unknown option {name}; this job has: {', '.join(defaults) or 'none'}"
            )
        if isinstance(defaults[name], IndexSpec):
            options[name] = IndexSpec.from_yaml(raw_value)
        else:
            options[name] = (
                raw_value
                if parameters[name].annotation.startswith("str")
                else yaml.safe_load(raw_value)
            )
    return options
