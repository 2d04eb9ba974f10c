"""Command-line interface: ``python -m emberbook <job> [options]``.

A job is any public function in ``plans`` or ``streaming`` that takes ``spark`` as its first
parameter and returns a DataFrame. Its remaining parameters become command-line options.
"""

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import ModuleType

from pyspark.sql import DataFrame

from emberbook import plans, streaming
from emberbook.operators.filters import Filter
from emberbook.session import build_session

Job = Callable[..., DataFrame]

_OPTION_TYPES: dict[object, dict] = {
    str: {"type": str},
    str | None: {"type": str},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat},
    datetime: {
        "type": lambda text: (
            datetime.now() if text == "now" else datetime.fromisoformat(text)
        ),
        "metavar": "TIME|now",
    },
    Sequence[str]: {"nargs": "+"},
    Sequence[str] | None: {"nargs": "+"},
    Mapping[str, str]: {"type": json.loads, "metavar": "JSON"},
    Sequence[Filter]: {
        "type": lambda text: [Filter(**spec) for spec in json.loads(text)],
        "metavar": "JSON",
    },
}


def find_jobs() -> dict[str, Job]:
    """Discover all jobs and return them keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= find_module_jobs(importlib.import_module(module_info.name))
    return dict(sorted(jobs.items()))


def find_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in ``module``, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function, eval_str=True)
    return (
        not function.__name__.startswith("_")
        and next(iter(signature.parameters), None) == "spark"
        and signature.return_annotation is DataFrame
    )


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="emberbook", description="Run one Spark job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for param in list(inspect.signature(job, eval_str=True).parameters.values())[
            1:
        ]:
            required = param.default is param.empty
            subparser.add_argument(
                "--" + param.name.replace("_", "-"),
                required=required,
                default=None if required else param.default,
                help=(
                    None
                    if required or param.default is None
                    else "default: %(default)s"
                ),
                **_OPTION_TYPES[param.annotation],
            )
        subparser.add_argument(
            "--result-dir", help="store the returned rows here as Parquet"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    jobs = jobs or find_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    result_dir = options.pop("result_dir")
    result_df = jobs[job_name](build_session(f"emberbook {job_name}"), **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show()
