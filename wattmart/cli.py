"""Command-line interface for running jobs."""

import argparse
import datetime as dt
import inspect
import logging
import typing
from collections.abc import Sequence

from wattmart.errors import WattmartError
from wattmart.jobs import JOBS, Job
from wattmart.plans.workspace import Run
from wattmart.runtime import build_session

_RUN_OPTIONS = ("output_dir", "run_id", "clock", "seed", "strict")

# Maps a job parameter's type hint to its add_argument() keyword arguments.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    str: {},
    Sequence[str]: {"nargs": "+"},
    dt.date: {"type": dt.date.fromisoformat},
    dt.datetime: {"type": dt.datetime.fromisoformat},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing run settings and job parameters as options."""
    common = argparse.ArgumentParser(add_help=False, argument_default=argparse.SUPPRESS)
    common.add_argument(
        "--source-dir", required=True, help="folder that holds the input tables"
    )
    common.add_argument(
        "--output-dir",
        help="folder for the warehouse and the runs (default: a new scratch folder)",
    )
    common.add_argument("--run-id", help="give the id of a stopped run to restart it")
    common.add_argument(
        "--clock",
        type=dt.datetime.fromisoformat,
        help="UTC time to store in audit columns",
    )
    common.add_argument("--seed", type=int)
    common.add_argument(
        "--strict",
        action="store_true",
        help="stop on failed checks instead of recording them",
    )
    common.add_argument(
        "--result",
        help="new folder to write the job's result to as Parquet, instead of showing it",
    )
    common.add_argument(
        "--master", help="Spark master, if not started through spark-submit"
    )

    parser = argparse.ArgumentParser(
        prog="wattmart", description="Run one job of the electricity price study."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_job_options(
            subparsers.add_parser(
                name, parents=[common], help=summary, description=description
            ),
            job,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested job and return the exit code: 0 on success, 1 if it raises ``WattmartError``."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("wattmart").setLevel(logging.INFO)

    run = Run(**{name: options.pop(name) for name in _RUN_OPTIONS if name in options})
    job = JOBS[options.pop("job")]
    result_path = options.pop("result", None)
    try:
        result_df = job(build_session(options.pop("master", None)), run=run, **options)
    except WattmartError as error:
        logging.getLogger("wattmart").error("%s", error)
        return 1
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(50, truncate=40)
    return 0


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    type_hints = typing.get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[3:]:
        if type_hints[name] in _ARGPARSE_KWARGS_BY_TYPE:
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **_ARGPARSE_KWARGS_BY_TYPE[type_hints[name]],
            )
