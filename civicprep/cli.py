"""Command-line interface. Job failures propagate as exceptions, so the process exits with a non-zero status."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from civicprep.catalog import QUERIES
from civicprep.operators.encoding import load_codes
from civicprep.plans.codes import SEVERITY_CODES
from civicprep.plans.intake import fates, inspection, loading, recovery
from civicprep.plans.prepare import cleaned, full_run, reports, staging
from civicprep.plans.register.stores import CleanedHousingStore, ViolationRegister
from civicprep.session import build_session
from civicprep.sources.lines import read_delivery, read_lines
from civicprep.sources.tables import read_with_schema, write_table
from civicprep.streaming import changes, preparation, shooting_runs

FILE_JOBS = {
    "inspect-quotes": staging.run_inspect_quotes,
    "preprocess-housing": staging.run_preprocess_housing,
    "index-housing": staging.run_index_housing,
    "index-shooting": staging.run_index_shooting,
    "profile-housing": reports.run_profile_housing,
    "profile-shooting": reports.run_profile_shooting,
    "clean-housing": cleaned.run_clean_housing,
    "clean-shooting": cleaned.run_clean_shooting,
    "export-housing": cleaned.run_export_housing,
    "export-shooting": cleaned.run_export_shooting,
    "load-housing": loading.run_load_housing,
    "load-shooting": loading.run_load_shooting,
    "rejoin-housing": recovery.run_rejoin_housing,
    "realign-housing": recovery.run_realign_housing,
    "clean-housing-lossless": recovery.run_clean_housing_lossless,
    "housing-fates": fates.run_housing_fates,
    "shooting-fates": fates.run_shooting_fates,
}
STREAMS = {
    "stream-clean-housing": preparation.start_clean_housing,
    "stream-index-shooting": preparation.start_index_shooting,
    "stream-profile-shooting": preparation.start_profile_shooting,
    "stream-daily-changes": changes.start_daily_changes,
    "stream-open-violations": changes.start_open_counts,
    "stream-reopen-alerts": changes.start_reopen_alerts,
    "stream-shooting-runs": shooting_runs.start_shooting_runs,
}

# Maps a job parameter to the CLI option added for jobs that accept it.
_OPTIONS = {
    "severities": (
        "--status-codes",
        {"help": "a Parquet table to replace the built-in severities"},
    ),
    "only": (
        "--only",
        {"metavar": "REPORT", "help": "write just this report, such as nulls or dates"},
    ),
    "follow": (
        "--follow",
        {
            "action": "store_true",
            "help": "keep running when the inbox has been taken in",
        },
    ),
    "as_text": (
        "--text",
        {
            "action": "store_true",
            "dest": "as_text",
            "help": "the files are text, not Parquet",
        },
    ),
    "max_batch_bytes": (
        "--max-batch-bytes",
        {"type": int, "help": "take in about this much per batch at most"},
    ),
    "max_share": (
        "--max-share",
        {"type": float, "help": "the largest share of missing values in a column kept"},
    ),
    "as_of": (
        "--as-of",
        {
            "type": date.fromisoformat,
            "help": "a day of the last month to report, as YYYY-MM-DD",
        },
    ),
    "violations": (
        "--violations",
        {"required": True, "help": "the Parquet snapshot that the feed changes"},
    ),
}

_LINES_HELP = "a text file, a folder of text files, or a .parquet table of lines"


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _load_severity_option(spark: SparkSession, arguments: Namespace) -> dict:
    path = getattr(arguments, "status_codes", None)
    return (
        {
            "severities": load_codes(
                read_with_schema(spark, path, "status_codes"), SEVERITY_CODES.default
            )
        }
        if path
        else {}
    )


def _get_options(arguments: Namespace, *names: str) -> dict:
    """Return the named options, omitting any that are absent or ``None``."""
    return {
        name: value
        for name in names
        if (value := getattr(arguments, name, None)) is not None
    }


def _run_file_job(job: Callable, spark: SparkSession, arguments: Namespace) -> None:
    job(
        spark,
        arguments.source,
        arguments.prefix,
        **_get_options(arguments, "only"),
        **_load_severity_option(spark, arguments),
    )


def _run_prepare_all(spark: SparkSession, arguments: Namespace) -> None:
    paths = arguments.housing, arguments.shooting, arguments.output
    full_run.run_prepare_all(
        spark,
        *paths,
        arguments.stage or full_run.STAGES,
        **_load_severity_option(spark, arguments),
    )


def _run_check_delivery(spark: SparkSession, arguments: Namespace) -> None:
    deliveries = read_delivery(spark, arguments.housing), read_delivery(
        spark, arguments.shooting
    )
    write_table(inspection.check_files(*deliveries), arguments.output)


def _run_append(spark: SparkSession, arguments: Namespace) -> None:
    """Clean raw housing files and append the rows that are not already in the stored table."""
    store = CleanedHousingStore(
        spark, arguments.store, **_load_severity_option(spark, arguments)
    )
    if arguments.start_from:
        store.start(read_lines(spark, arguments.start_from))
    store.add(read_delivery(spark, arguments.delivery))


def _run_merge(spark: SparkSession, arguments: Namespace) -> None:
    """Merge a change feed batch into the stored violation register."""
    register = ViolationRegister(spark, arguments.register)
    if arguments.start_from:
        register.start(read_with_schema(spark, arguments.start_from, "violations"))
    register.merge(read_with_schema(spark, arguments.updates, "violation_updates"))


def _run_export_register(spark: SparkSession, arguments: Namespace) -> None:
    """Export the current register snapshot to a single plain Parquet table."""
    write_table(ViolationRegister(spark, arguments.register).read(), arguments.output)


def _run_compact(spark: SparkSession, arguments: Namespace) -> None:
    ViolationRegister(spark, arguments.register).compact(arguments.output)


def _run_stream(start: Callable, spark: SparkSession, arguments: Namespace) -> None:
    options = _load_severity_option(spark, arguments) | _get_options(
        arguments, "as_text", "max_batch_bytes"
    )
    first_arg = (
        read_with_schema(spark, arguments.violations, "violations")
        if "violations" in arguments
        else spark
    )
    start(
        first_arg, arguments.inbox, arguments.output, arguments.follow, **options
    ).awaitTermination()


def _run_query(query: Callable, spark: SparkSession, arguments: Namespace) -> None:
    result_df = query(
        spark,
        arguments.tables,
        **_get_options(arguments, "output", "max_share", "as_of"),
    )
    if arguments.result:
        write_table(result_df, arguments.result)
    else:
        result_df.show()


def _add_command(
    commands, name: str, described_by: Callable, run: Callable, **paths: str
) -> ArgumentParser:
    command = commands.add_parser(
        name,
        help=_get_docstring_summary(described_by),
        description=_get_docstring_summary(described_by),
    )
    command.set_defaults(run=run)
    for arg_name, help_text in paths.items():
        command.add_argument(arg_name, help=help_text)
    for parameter in inspect.signature(described_by).parameters:
        if parameter in _OPTIONS:
            _add_option(command, parameter)
    return command


def _add_option(command: ArgumentParser, parameter: str) -> None:
    flag, kwargs = _OPTIONS[parameter]
    command.add_argument(flag, **kwargs)


def build_parser() -> ArgumentParser:
    """Build the argument parser for all commands."""
    parser = ArgumentParser(
        prog="civicprep",
        description="Prepare and analyse housing and shooting exports.",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting; repeatable",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    add_command = partial(_add_command, commands)
    input_args = {"housing": _LINES_HELP, "shooting": _LINES_HELP}

    command = add_command(
        "prepare-all",
        full_run.run_prepare_all,
        _run_prepare_all,
        **input_args,
        output="the output folder",
    )
    command.add_argument(
        "--stage",
        action="append",
        choices=full_run.STAGES,
        help="run only this stage; repeatable",
    )
    for name, job in FILE_JOBS.items():
        add_command(
            name,
            job,
            partial(_run_file_job, job),
            source=_LINES_HELP,
            prefix="the start of each output path",
        )
    add_command(
        "check-delivery",
        inspection.check_files,
        _run_check_delivery,
        **input_args,
        output="a new Parquet table",
    )

    command = add_command(
        "append-housing",
        _run_append,
        _run_append,
        delivery=_LINES_HELP,
        store="its folder",
    )
    _add_option(command, "severities")
    command.add_argument(
        "--start-from", help="numbered housing lines to start a new table with"
    )
    command = add_command(
        "merge-updates",
        _run_merge,
        _run_merge,
        updates="a Parquet table",
        register="its folder",
    )
    command.add_argument(
        "--start-from",
        help="a Parquet table of violations to start a new register with",
    )
    add_command(
        "export-register",
        _run_export_register,
        _run_export_register,
        register="its folder",
        output="a new table",
    )
    add_command(
        "compact-register",
        ViolationRegister.compact,
        _run_compact,
        register="its folder",
        output="a new folder",
    )

    for name, start in STREAMS.items():
        folder_args = {
            "inbox": "the folder in which files arrive",
            "output": "the folder for tables and checkpoint",
        }
        add_command(name, start, partial(_run_stream, start), **folder_args)

    queries = commands.add_parser(
        "query", help="Run one query over a folder of tables."
    )
    queries = queries.add_subparsers(required=True, metavar="NAME")
    for name, query in QUERIES.items():
        command = _add_command(
            queries,
            name,
            query,
            partial(_run_query, query),
            tables="a folder of <name>.parquet",
        )
        command.add_argument(
            "--result",
            help="write the result here as Parquet instead of showing its first rows",
        )
        if "output" in inspect.signature(query).parameters:
            command.add_argument(
                "--output",
                help="keep the tables that the job writes here, not in scratch storage",
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, creating a Spark session if none is provided."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("civicprep").setLevel(logging.INFO)
    settings = dict(setting.split("=", 1) for setting in arguments.conf)
    arguments.run(spark or build_session(settings=settings), arguments)
