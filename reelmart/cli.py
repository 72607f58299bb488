"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from typing import get_args

from reelmart.catalog import Job, all_jobs
from reelmart.session import get_session

PARSERS = {str: str, int: int, float: float, date: date.fromisoformat}

# Help text for options shared by multiple jobs.
OPTION_HELP = {
    "raw_dir": "the raw zone",
    "gold_dir": "the folder of the gold tables",
    "out_dir": "the folder in which the job's tables are written",
    "table_dir": "the folder of the streaming table and its checkpoint",
    "api_url": "the base URL of the live API",
    "run_day": "the last day to fetch; today for the live API",
    "lookback_days": "how many days up to the watermark are taken again; one for the live API",
    "cutoff": "the first day that the first load, or the training, doesn't see",
}


class ConsoleLogHandler(logging.StreamHandler):
    """Log handler that writes to the console and tracks whether an error was logged."""

    def __init__(self) -> None:
        super().__init__()
        self.setFormatter(logging.Formatter("%(asctime)s %(levelname)s %(message)s"))
        self.saw_error = False

    def emit(self, record: logging.LogRecord) -> None:
        self.saw_error |= record.levelno >= logging.ERROR
        super().emit(record)


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> int:
    """Run one job. Return exit code 1 if any account or table failed, so that a scheduler can retry."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, master, conf, output = (
        options.pop(name) for name in ("job", "master", "conf", "output")
    )

    logger = logging.getLogger("reelmart")
    handler = ConsoleLogHandler()
    logger.setLevel(logging.INFO)
    logger.addHandler(handler)
    try:
        result = job(get_session(master, dict(conf)), **options)
    finally:
        logger.removeHandler(handler)

    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)
    return int(handler.saw_error)


def build_parser(jobs: dict[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelmart", description="Video engagement analytics on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or all_jobs()).items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder with the input tables")
        _add_job_options(command, job)
        command.add_argument(
            "--output",
            help="write the result as Parquet to this new folder instead of showing it",
        )
        command.add_argument(
            "--master", help="where Spark runs, if spark-submit doesn't say"
        )
        command.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            help="a Spark setting, KEY=VALUE",
        )
    return parser


def _add_job_options(command: argparse.ArgumentParser, job: Job) -> None:
    _session, _data_dir, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        parameter_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        required = parameter.default is parameter.empty
        default = None if required else parameter.default
        help_text = OPTION_HELP.get(parameter.name, parameter.name.replace("_", " "))
        command.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=PARSERS[parameter_type],
            required=required,
            default=default,
            help=help_text if default is None else f"{help_text} (default: {default})",
        )


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value
