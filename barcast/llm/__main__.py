"""Run a text processing job on the tables in a directory."""

import argparse
import inspect
from collections.abc import Sequence

from barcast.cli import parse_job_options
from barcast.llm import jobs
from barcast.session import build_session

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if inspect.getfullargspec(job).args == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    """Entry point for ``python -m barcast.llm``."""
    job_summaries = (
        f"{name:26}{inspect.getdoc(job).splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="python -m barcast.llm",
        description=__doc__,
        epilog="\n".join(job_summaries).replace("``", ""),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument("--set", action="append", default=[], metavar="OPTION=VALUE")
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    result = job(
        build_session(args.master), args.data, **parse_job_options(job, args.set)
    )
    result.write.parquet(args.output)


if __name__ == "__main__":
    main()
