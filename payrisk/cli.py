"""Run any job from the command line: ``python -m payrisk <job> --data-dir ...``.

Each job's options are derived from its function signature.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from payrisk.plans import (
    card_analysis,
    card_intake,
    card_models,
    card_preparation,
    card_studies,
    ci_logs,
    end_to_end,
    graph,
    intake,
    payment_model,
    privacy,
    quality,
    rollups,
    scoring,
    store,
    warehouse,
)
from payrisk.session import build_session
from payrisk.streaming import cards, payments

_JOB_MODULES = (
    intake,
    scoring,
    warehouse,
    rollups,
    store,
    quality,
    payment_model,
    graph,
    card_intake,
    card_analysis,
    card_preparation,
    card_models,
    card_studies,
    ci_logs,
    privacy,
    payments,
    cards,
    end_to_end,
)
Jobs = dict[str, Callable[..., DataFrame]]
JOBS: Jobs = {job.__name__: job for module in _JOB_MODULES for job in module.JOBS}

_log = logging.getLogger(__name__)


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="payrisk", description="Payment and card fraud analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        parameters = inspect.signature(job).parameters
        # Make this option required; otherwise the output would go to a scratch directory and be lost on exit.
        output_param = "output_dir" if "output_dir" in parameters else "model_dir"
        for parameter in list(parameters.values())[1:]:
            if parameter.name == output_param:
                parameter = parameter.replace(default=parameter.empty)
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argparse_options(parameter)
            )
        subparser.add_argument(
            "--save-to",
            help="write the result to this new Parquet folder instead of showing it",
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> int:
    """Run the selected job. Return exit code 1 if it is the quality report and it found errors, otherwise 0."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    save_to = options.pop("save_to")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("payrisk").setLevel(logging.INFO)
    if (
        "as_of" in options
        and options["as_of"] is inspect.signature(job).parameters["as_of"].default
    ):
        _log.warning("No --as-of was given: running as of %s", options["as_of"])

    result_df = job(build_session(f"payrisk {job.__name__}"), **options)
    if save_to:
        result_df.write.parquet(save_to)
    else:
        result_df.show(truncate=40)
    return int(
        job is quality.daily_quality_report
        and quality.run_status(result_df) == "failed"
    )


def _argparse_options(parameter: inspect.Parameter) -> dict:
    param_type, default = parameter.annotation, parameter.default
    if isinstance(param_type, UnionType):
        (param_type,) = (
            member for member in get_args(param_type) if member is not NoneType
        )
    if param_type is bool:
        return {"action": "store_true"}
    kwargs = {"required": True} if default is parameter.empty else {"default": default}
    if default not in (parameter.empty, None):
        kwargs["help"] = "default: %(default)s"
    if get_origin(param_type) is Sequence:
        return kwargs | {"nargs": "+"}
    return kwargs | {
        "type": (
            param_type.fromisoformat if param_type in (date, datetime) else param_type
        )
    }
