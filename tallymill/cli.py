"""CLI that runs one job and writes its reports. Options are derived from the job's signature."""

import argparse
import datetime as dt
import inspect
from collections.abc import Callable, Mapping, Sequence
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tallymill.functions.parsing import DATE_FORMAT, TIMESTAMP_FORMAT
from tallymill.jobs import JOBS
from tallymill.plans.sizing import estimate_partitions
from tallymill.session import build_session
from tallymill.sinks.reports import FORMATS, write_reports
from tallymill.sources.files import SourceSpec, Source, as_source_spec
from tallymill.streaming.runner import LandingZone


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run the job named in the arguments and print the output paths of its reports."""
    args = build_parser(jobs).parse_args(argv)
    try:
        _run_job(jobs[args.job], args)
    except (AnalysisException, ValueError) as exc:
        raise SystemExit(f"tallymill {args.job}: {str(exc).splitlines()[0]}") from exc


def _run_job(job: Callable, args: argparse.Namespace) -> None:
    job_kwargs = {
        parameter.name: _value(parameter, args)
        for parameter in _get_job_parameters(job)
    }
    spark = build_session(f"tallymill {args.job}")
    _tune_shuffle_partitions(
        spark, [job_kwargs[p.name] for p in _get_job_parameters(job) if _is_location(p)]
    )
    reports = job(spark, **job_kwargs)
    if args.output:
        for path in write_reports(reports, args.output, args.reports, args.format):
            print(path)


def _tune_shuffle_partitions(
    spark: SparkSession, locations: list[Source | LandingZone]
) -> None:
    """Set the shuffle partition count from the input size, unless already set or streaming."""
    conf_key = "spark.sql.shuffle.partitions"
    is_stream = any(isinstance(location, LandingZone) for location in locations)
    if spark.conf.get(conf_key, None) is None and not is_stream:
        spark.conf.set(
            conf_key,
            estimate_partitions(
                spark, (as_source_spec(location).rows for location in locations)
            ),
        )


def build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tallymill", description="Run an analytics job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        parameters = _get_job_parameters(job)
        for parameter in parameters:
            _add_option(subparser, parameter)
        if any(
            parameter.annotation in (Source, LandingZone) for parameter in parameters
        ):
            _add_input_options(subparser)
        has_table = any(map(_is_table, parameters))
        subparser.add_argument(
            "--output", required=not has_table, help="folder for the reports"
        )
        subparser.add_argument(
            "--reports", nargs="+", help="the reports to write (default: all)"
        )
        subparser.add_argument("--format", choices=list(FORMATS), default="parquet")
    return parser


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _is_table(parameter: inspect.Parameter) -> bool:
    return parameter.name.endswith("table")


def _is_location(parameter: inspect.Parameter) -> bool:
    """Check whether a parameter is a job input (any positional parameter) or a table path."""
    return parameter.kind is not parameter.KEYWORD_ONLY or _is_table(parameter)


def _get_parameter_type(parameter: inspect.Parameter) -> Any:
    """Return a parameter's unsubscripted type, using the first non-None member of a union."""
    annotation = parameter.annotation
    if isinstance(annotation, UnionType):
        annotation = next(
            member for member in get_args(annotation) if member is not NoneType
        )
    return get_origin(annotation) or annotation


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    float: {"type": float},
    dt.date: {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence: {"nargs": "+"},
    Mapping: {"nargs": "+", "type": _parse_key_value, "metavar": "KEY=VALUE"},
}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    kwargs = dict(_ARGPARSE_KWARGS_BY_TYPE.get(_get_parameter_type(parameter), {}))
    if parameter.annotation == Sequence[int]:
        kwargs |= _ARGPARSE_KWARGS_BY_TYPE[int]
    if parameter.default is parameter.empty:
        kwargs["required"] = True
    else:
        kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)
    if _get_parameter_type(parameter) is LandingZone:
        parser.add_argument(
            "--landing-format", choices=["parquet", "csv"], default="parquet"
        )
        parser.add_argument("--files-per-batch", type=int)
        parser.add_argument(
            "--interval", help="keep running, a batch every e.g. '1 minute'"
        )


def _add_input_options(parser: argparse.ArgumentParser) -> None:
    for name, default_format in (("date", DATE_FORMAT), ("time", TIMESTAMP_FORMAT)):
        help_text = (
            f"patterns to read {name}s by, tried in order (default: {default_format})"
        )
        parser.add_argument(f"--{name}-layouts", nargs="+", default=(), help=help_text)
    parser.add_argument(
        "--multiline", action="store_true", help="CSV cells may hold line breaks"
    )


def _value(parameter: inspect.Parameter, args: argparse.Namespace) -> Any:
    value = getattr(args, parameter.name)
    if parameter.annotation not in (Source, LandingZone):
        return dict(value) if _get_parameter_type(parameter) is Mapping else value
    read_options = args.date_layouts, args.time_layouts, args.multiline
    if parameter.annotation is LandingZone:
        trigger_options = args.files_per_batch, args.interval
        return LandingZone(value, args.landing_format, *trigger_options, *read_options)
    return SourceSpec(value, *read_options)
