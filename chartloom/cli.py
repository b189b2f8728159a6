"""Run any job from a shell or through ``spark-submit``. Job parameters are exposed as command-line options."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

import yaml
from pyspark.sql import DataFrame

from chartloom.plans import (
    datasets,
    early_stopping,
    evaluation,
    examples,
    labels,
    notes,
    pairs,
    prediction,
    pretraining,
    records,
    training,
)
from chartloom.runtime.session import build_session
from chartloom.streaming import jobs as streams
from chartloom.streaming import refresh

_DATA_MODULES = (notes, labels, datasets, records, pairs, examples)
_MODULES = (
    *_DATA_MODULES,
    training,
    early_stopping,
    pretraining,
    prediction,
    evaluation,
    streams,
    refresh,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``modules`` that take ``spark`` first and return a DataFrame, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(function)
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Run the job named in ``argv``, then write its result to Parquet or show its first rows."""
    options = vars(_build_parser(modules).parse_args(argv))
    job = discover_jobs(modules)[options.pop("job")]
    result_path = options.pop("result")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    result = job(build_session(job.__name__), **options)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(truncate=60)


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        next(iter(signature.parameters)) == "spark"
        and signature.return_annotation is DataFrame
    )


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="chartloom", description="Lists and groups of settings are given as YAML."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(name, help=summary, description=description)
        job_parser.add_argument(
            "--result", help="a new folder for the returned rows, as Parquet"
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            job_parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_get_value_parser(parameter.annotation),
                default=argparse.SUPPRESS,
                # Require output_dir, because files written to scratch space are lost when the application exits.
                required=parameter.default is parameter.empty
                or parameter.name == "output_dir",
                help=(
                    None
                    if parameter.default in (parameter.empty, None)
                    else f"default: {parameter.default}"
                ),
            )
    return parser


def _get_value_parser(annotation) -> Callable[[str], object]:
    def value(text: str):
        parsed = (
            yaml.safe_load(text)
            if annotation is bool or text.startswith(("[", "{"))
            else text
        )
        if dataclasses.is_dataclass(annotation):
            return (
                annotation(**parsed) if isinstance(parsed, dict) else annotation(parsed)
            )
        if annotation is bool and not isinstance(parsed, bool):
            raise ValueError(text)
        return parsed

    return annotation if annotation in (int, float) else value
