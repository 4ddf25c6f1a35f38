"""Command-line interface for the corpus jobs. Writes results and reports errors the same way as ``tidecast.cli``."""

import argparse
from collections.abc import Sequence
from functools import partial

from tidecast.cli import describe_jobs, execute, find_module_jobs, run_job
from tidecast.llm import jobs


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    jobs_by_name = find_module_jobs(jobs)
    parser = argparse.ArgumentParser(
        prog=__package__, description="Text corpus jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe all jobs")
    run_parser = subparsers.add_parser("run", help="run a job on a folder of tables")
    run_parser.add_argument("job", choices=jobs_by_name, metavar="JOB")
    run_parser.add_argument("--data", required=True, help="the folder of input tables")
    run_parser.add_argument("--output", required=True, help="the folder to write to")

    args = parser.parse_args(argv)
    if args.command == "list":
        print(describe_jobs(jobs_by_name))
        return 0
    return execute(
        args.command, partial(run_job, jobs_by_name[args.job], args.data), args.output
    )
