"""Command-line interface with one subcommand per job and job parameters exposed as options."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from railtally import plans
from railtally.session import build_session
from railtally.sources.scratch import temporary_steps

Job = Callable[..., DataFrame]


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a module that take ``spark, data_dir`` first."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def find_jobs() -> dict[str, Job]:
    """Discover the jobs in all modules of :mod:`railtally.plans`."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def _assignment(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key.strip(), value


class _StoreMapping(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        setattr(namespace, self.dest, dict(values))


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.default is parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    param_types = (parameter.annotation, *typing.get_args(parameter.annotation))
    if typing.get_origin(parameter.annotation) is dict:
        kwargs |= {"type": _assignment, "nargs": "+", "action": _StoreMapping}
    elif bool in param_types:
        kwargs |= {"action": argparse.BooleanOptionalAction}
    else:
        kwargs |= {"type": next((t for t in (int, float) if t in param_types), str)}
    parser.add_argument("--" + parameter.name.replace("_", "-"), **kwargs)


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="railtally", description="Run a job on Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_assignment,
        metavar="NAME=VALUE",
        help="a Spark setting, which wins over the library's own",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("data_dir", help="the folder that holds the tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result there as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print if not saving"
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """Run the job named on the command line and print or save its result."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("railtally").setLevel(logging.INFO)
    jobs = jobs or find_jobs()
    args = vars(_build_parser(jobs).parse_args(argv))
    job_name, conf, save_path, num_rows = map(args.pop, ("job", "conf", "save", "show"))
    spark = SparkSession.getActiveSession() or build_session(settings=dict(conf))
    with temporary_steps(spark):
        result_df = jobs[job_name](spark, **args)
        if save_path:
            result_df.write.parquet(save_path)
        else:
            result_df.show(num_rows, truncate=False)
