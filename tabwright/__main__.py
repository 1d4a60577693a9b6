"""CLI entry point: ``python -m tabwright list``, or ``run JOB... --input DIR --output DIR``."""

import argparse
import logging
from collections.abc import Sequence

from tabwright.catalog import all_jobs
from tabwright.plans.full_run import full_preparation_run, run_job
from tabwright.session import build_session
from tabwright.sources.workspace import Workspace


def main(argv: Sequence[str] | None = None) -> None:
    """List the available jobs, run selected jobs, or run the full preparation pipeline."""
    jobs = all_jobs()
    args = _parser(list(jobs)).parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name}: {job.__doc__.splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tabwright").setLevel(logging.INFO)
    spark = build_session()
    if args.command == "prepare":
        full_preparation_run(spark, args.input, args.output).show(truncate=False)
        return
    for name in args.jobs:
        run_job(jobs[name], args.input, Workspace(spark, args.output)).show()


def _parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tabwright", description="Prepare tables for modelling."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    run = commands.add_parser("run", help="run jobs and write each result as a table")
    run.add_argument("jobs", nargs="+", choices=job_names, metavar="JOB")
    prepare = commands.add_parser("prepare", help="run or resume the whole preparation")
    for command in (run, prepare):
        command.add_argument(
            "--input", required=True, help="folder of <table>.parquet inputs"
        )
        command.add_argument(
            "--output", required=True, help="folder for the written tables"
        )
    return parser


if __name__ == "__main__":
    main()
