"""Command-line interface. Options and help text come from each job's signature and docstring."""

import inspect
import json
import logging
import re
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable, Iterable, Mapping, Sequence
from types import UnionType
from typing import Literal, get_args, get_origin

from pyspark.sql import SparkSession

from tickengine.catalog import BATCH_JOBS, REPLAYS, STREAM_JOBS
from tickengine.session import build_session
from tickengine.streaming.settings import StreamSettings

# Spark configuration is passed through spark-submit, so spark_conf gets no option.
_SETTINGS = {
    name: parameter
    for name, parameter in inspect.signature(StreamSettings).parameters.items()
    if name != "spark_conf"
}
# Required in the CLI: without these, a job writes to temporary storage that is deleted on exit.
_DESTINATIONS = ("output_dir", "topic")
_SETTINGS_HELP = dict(
    re.findall(r"^ +(\w+): (.+)$", StreamSettings.__doc__, re.MULTILINE)
)


def main(
    argv: Sequence[str] | None = None, parser: ArgumentParser | None = None
) -> None:
    """Run the job specified in ``argv``, which defaults to the process arguments."""
    options = vars((parser or build_parser()).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickengine").setLevel(logging.INFO)
    runner = options.pop("runner")
    job = options.pop("job")
    runner(build_session(job.__name__), job, options)


def build_parser() -> ArgumentParser:
    """Build the parser for the ``run <job>`` and ``stream <job>`` subcommands."""
    parser = ArgumentParser(
        prog="tickengine", description="Stock tick analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    run_parser = subparsers.add_parser("run", help="run a job over a folder of tables")
    add_table_jobs(run_parser, (*BATCH_JOBS, *REPLAYS))

    stream_parser = subparsers.add_parser("stream", help="run a job on a live topic")
    stream_subparsers = stream_parser.add_subparsers(required=True, metavar="job")
    for job in STREAM_JOBS:
        job_parser = stream_subparsers.add_parser(
            job.__name__.removesuffix("_job"), **_get_help_kwargs(job)
        )
        _add_options(
            job_parser, [*_SETTINGS.values(), *_get_job_parameters(job)], _SETTINGS_HELP
        )
        job_parser.set_defaults(runner=_run_stream, job=job)
    return parser


def add_table_jobs(parser: ArgumentParser, jobs: Iterable[Callable]) -> None:
    """Add a subcommand to ``parser`` for each job. Jobs must accept ``(spark, data_dir)``."""
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in jobs:
        job_parser = subparsers.add_parser(job.__name__, **_get_help_kwargs(job))
        job_parser.add_argument(
            "--data-dir", required=True, help="The folder that holds the tables."
        )
        job_parser.add_argument(
            "--save-to", help="A new folder for the result; else it is previewed."
        )
        _add_options(job_parser, _get_job_parameters(job), {})
        job_parser.set_defaults(runner=_run_on_tables, job=job)


def _run_on_tables(
    spark: SparkSession, job: Callable, options: dict[str, object]
) -> None:
    output_path = options.pop("save_to")
    result_df = job(spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)


def _run_stream(spark: SparkSession, job: Callable, options: dict[str, object]) -> None:
    settings = StreamSettings(**{name: options.pop(name) for name in _SETTINGS})
    print(json.dumps(job(spark, settings, **options).run(), sort_keys=True))


def _get_help_kwargs(job: Callable) -> dict[str, object]:
    docstring = inspect.getdoc(job).replace("``", "")
    return {
        "help": docstring.partition("\n")[0].replace("%", "%%"),
        "description": docstring,
        "formatter_class": RawDescriptionHelpFormatter,
    }


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return the job's parameters after ``spark`` and ``data_dir`` or ``settings``."""
    return list(inspect.signature(job).parameters.values())[2:]


def _add_options(
    parser: ArgumentParser,
    parameters: Iterable[inspect.Parameter],
    help_texts: Mapping[str, str],
) -> None:
    for parameter in parameters:
        is_required = (
            parameter.default is parameter.empty or parameter.name in _DESTINATIONS
        )
        help_text = help_texts.get(parameter.name, "")
        if not is_required and parameter.default is not None:
            help_text += " Default: %(default)s."
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=is_required,
            default=parameter.default,
            help=help_text,
            **_get_argument_kwargs(parameter.annotation),
        )


def _get_argument_kwargs(annotation: object) -> dict[str, object]:
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin is Literal:
        return {"choices": type_args}
    if origin is Sequence:
        return {"type": type_args[0], "nargs": "+"}
    if origin is UnionType:
        return _get_argument_kwargs(type_args[0])
    return {"action": "store_true"} if annotation is bool else {"type": annotation}
