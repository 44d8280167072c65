"""Command-line interface for listing and running jobs."""

from __future__ import annotations

import argparse
import ast
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass, replace
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from offerlens.plans import (
    billing,
    campaigns,
    evaluation,
    exploration,
    features,
    first_look,
    sampling,
    segments,
    training,
    tuning,
    variants,
)
from offerlens.session import start_session
from offerlens.sources.stages import StageStore
from offerlens.streaming import jobs as streams

Job = Callable[..., DataFrame]

_BATCH_JOB_MODULES = (
    exploration,
    segments,
    billing,
    features,
    sampling,
    training,
    tuning,
    variants,
    evaluation,
    campaigns,
)


class SettingError(ValueError):
    """Raised when a ``--set`` override has an unknown name or an unparsable value."""


def find_jobs(
    modules: Sequence[ModuleType] = (*_BATCH_JOB_MODULES, streams)
) -> dict[str, Job]:
    """Return the public functions in ``modules`` whose first parameters are ``spark, data_dir``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def resolve_job_settings(job: Job, overrides: Sequence[str] = ()) -> dict[str, object]:
    """Return a job's default settings with overrides such as ``k=20`` or ``trainer.n_trees=100`` applied."""
    parameters = list(inspect.signature(job).parameters.values())[2:]
    settings = {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.name != "output_dir"
    }
    for override in overrides:
        path, _, raw_value = override.partition("=")
        settings = _apply_override(settings, path.split("."), raw_value)
    return settings


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Job] | None = None,
    program: str = "offerlens",
) -> None:
    """Parse the arguments and run the command. Other entry points can pass their own ``jobs`` and ``program`` name."""
    parser = _build_parser(jobs or find_jobs(), program)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("offerlens").setLevel(logging.INFO)
    try:
        args.command(args)
    except SettingError as error:
        parser.error(str(error))


def _list(args: argparse.Namespace) -> None:
    for name, job in args.jobs.items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    job = args.jobs[args.job]
    if args.first_look:
        job = getattr(first_look, args.job, job)
    settings = resolve_job_settings(job, args.set)
    spark = start_session(args.local_cores)
    if "output_dir" in inspect.signature(job).parameters:
        result = job(spark, args.input, args.output, **settings)
    else:
        result = StageStore(spark, args.output).write(
            args.job, job(spark, args.input, **settings)
        )
    result.show(args.show, truncate=40)


def _build_parser(jobs: Mapping[str, Job], program: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=program, description="List the Spark jobs, or run one on a data folder."
    )
    parser.set_defaults(jobs=jobs)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list)

    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.set_defaults(command=_run)
    run_parser.add_argument("job", choices=list(jobs), metavar="JOB")
    run_parser.add_argument(
        "--input", required=True, help="the folder with the source tables"
    )
    run_parser.add_argument(
        "--output", required=True, help="the folder for the stages; reuse it to resume"
    )
    run_parser.add_argument(
        "--local-cores",
        type=int,
        metavar="N",
        help="run on this machine with so many cores",
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="change a setting of the job",
    )
    run_parser.add_argument(
        "--first-look",
        action="store_true",
        help="narrow a search to four candidates on three folds",
    )
    run_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    return parser


def _apply_override(config: object, path: Sequence[str], raw_value: str) -> object:
    """Return a copy of a nested mapping or dataclass with the value at ``path`` parsed from ``raw_value``."""
    if not path:
        return _parse_value(raw_value, like=config)
    values = (
        vars(config)
        if is_dataclass(config)
        else config if isinstance(config, Mapping) else {}
    )
    if path[0] not in values:
        raise SettingError(
            f"unknown setting {path[0]!r}; there are: {', '.join(map(str, values)) or 'none'}"
        )
    update = {path[0]: _apply_override(values[path[0]], path[1:], raw_value)}
    return replace(config, **update) if is_dataclass(config) else {**values, **update}


def _parse_value(raw_value: str, like: object) -> object:
    if isinstance(like, str):
        return raw_value
    if isinstance(like, date):
        return type(like).fromisoformat(raw_value)
    try:
        return ast.literal_eval(raw_value)
    except (SyntaxError, ValueError):
        if like is None:
            return raw_value
        raise SettingError(
            f"cannot read {raw_value!r} as a value like {like!r}"
        ) from None
