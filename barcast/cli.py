"""Command-line interface to list jobs, run a job, or forecast a single symbol."""

import argparse
import ast
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from barcast.models.architectures import ARCHITECTURES
from barcast.plans import (
    backtests,
    charts,
    deployment,
    exploration,
    extraction,
    features,
    forecasts,
    learning,
    loading,
    market,
    networks,
    quality,
    track_record,
    windows,
)
from barcast.service import predict
from barcast.session import build_session
from barcast.settings import HORIZON, LOOKBACK, Sampling, TrainingConfig
from barcast.streaming import ingest, live_forecasts

_JOB_MODULES = (
    *(extraction, quality, loading, ingest),
    *(features, windows, exploration, market, charts),
    *(
        forecasts,
        live_forecasts,
        backtests,
        track_record,
        learning,
        deployment,
        networks,
    ),
)
_STORE_WRITER_MODULES = (loading, ingest, live_forecasts, deployment)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and "data_dir" in inspect.signature(function).parameters
}


def _parse_literal(text: str) -> object:
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def parse_job_options(
    job: Callable[..., DataFrame], assignments: Sequence[str]
) -> dict:
    """Parse job options such as ``horizon=10``, ``network=gru`` or ``sampling.lookback=60``."""
    defaults = {"sampling": Sampling(), "training": TrainingConfig()} | (
        job.__kwdefaults__ or {}
    )
    options = {}
    for assignment in assignments:
        key, _, value = assignment.partition("=")
        name, _, field = key.partition(".")
        if field:
            options[name] = replace(
                options.get(name, defaults[name]), **{field: _parse_literal(value)}
            )
        else:
            options[name] = (
                ARCHITECTURES[value] if name == "network" else _parse_literal(value)
            )
    return options


def _resolve_job_options(
    job: Callable[..., DataFrame], args: argparse.Namespace
) -> dict:
    """Build job options from CLI arguments, raising if an option is missing or unsupported."""
    signature = inspect.signature(job)
    requires_store = (
        inspect.getmodule(job) in _STORE_WRITER_MODULES
        or "run_date" in signature.parameters
    )
    if requires_store and not args.store:
        raise ValueError("--store is required, or what this job writes would be lost")
    overrides = {"store_dir": args.store, "symbols": args.symbol}
    options = parse_job_options(job, args.set) | {
        name: value for name, value in overrides.items() if value
    }
    signature.bind_partial(**options)
    return options


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    common_parser.add_argument(
        "--store", help="folder to write to; may be the same as --data"
    )
    common_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )

    parser = argparse.ArgumentParser(prog="barcast", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")

    run_parser = commands.add_parser(
        "run", parents=[common_parser], help="run a job over the whole market"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--set", action="append", default=[], metavar="OPTION=VALUE"
    )
    run_parser.add_argument(
        "--symbol", action="append", help="run for this symbol only; may be repeated"
    )
    run_parser.add_argument(
        "--output", help="new folder for the result; else its first rows are shown"
    )

    predict_parser = commands.add_parser(
        "predict", parents=[common_parser], help="forecast one symbol, as JSON"
    )
    predict_parser.add_argument("symbol")
    predict_parser.add_argument(
        "--backward", default=LOOKBACK, help="days to look back on"
    )
    predict_parser.add_argument("--forward", default=HORIZON, help="days to predict")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Entry point for ``barcast`` and ``python -m barcast``."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        lines = (
            f"{name:30}{inspect.getdoc(job).splitlines()[0]}"
            for name, job in JOBS.items()
        )
        print("\n".join(lines).replace("``", ""))
    elif args.command == "predict":
        spark = build_session(args.master)
        request = (args.symbol, args.backward, args.forward)
        try:
            print(json.dumps(predict(spark, args.data, *request, store_dir=args.store)))
        except ValueError as error:
            parser.exit(1, f"{error}\n")
    else:
        job = JOBS[args.job]
        try:
            options = _resolve_job_options(job, args)
        except (KeyError, TypeError, ValueError) as error:
            parser.error(f"bad option for {args.job}: {error}")
        result = job(build_session(args.master), args.data, **options)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show()
