"""Run a job from the command line: ``python -m aerotally <job> <data_dir> <out_dir>``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import date

from aerotally.jobs import JOBS, Job
from aerotally.operators.lineage import scratch
from aerotally.session import build_session
from aerotally.sources.files import Folder, write_table
from aerotally.sources.tables import SCHEMAS, check_schema

# Parsers for CLI options, keyed by the type of the parameter's default value. Lists are passed as JSON.
OPTION_TYPES = {
    int: int,
    float: float,
    str: str,
    date: date.fromisoformat,
    tuple: json.loads,
}


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each job parameter of a supported type."""
    parser = argparse.ArgumentParser(
        prog="aerotally", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument("out_dir", help="the folder for the job's tables")
        for parameter in inspect.signature(job).parameters.values():
            if converter := OPTION_TYPES.get(type(parameter.default)):
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    flag,
                    type=converter,
                    default=parameter.default,
                    help="default: %(default)s",
                )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Validate the input schemas and run one job. If it takes no ``out_dir``, write its result under the job's name."""
    options = vars(build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("aerotally").setLevel(logging.INFO)
    job = jobs[options.pop("job")]
    out_dir = options.pop("out_dir")
    spark = build_session()
    for table_name in SCHEMAS:
        if Folder(spark, options["data_dir"]).has(f"{table_name}.parquet"):
            check_schema(spark, options["data_dir"], table_name)
    with scratch(spark):
        if "out_dir" in inspect.signature(job).parameters:
            job(spark, out_dir=out_dir, **options)
        else:
            write_table(job(spark, **options), f"{out_dir}/{job.__name__}")


if __name__ == "__main__":
    main()
