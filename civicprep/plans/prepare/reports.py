"""Jobs that run a profiler and write its reports."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicprep.operators.line_profile import (
    LineProfiler,
    date_report,
    null_report,
    status_report,
)
from civicprep.plans.exports import HOUSING_PROFILER, SHOOTING_PROFILER
from civicprep.session import run_concurrently
from civicprep.sources.folders import materialize, should_write_output
from civicprep.sources.lines import read_lines, read_report, write_lines, write_report

NULLS = "nulls"
DATES = "dates"
MISSING_COORDINATES = "missing_coords"
STATUSES = "unique_val"

_STANDALONE_REPORT_BUILDERS = {
    NULLS: LineProfiler.null_counts,
    DATES: LineProfiler.date_range,
    MISSING_COORDINATES: LineProfiler.missing_coordinates,
    STATUSES: LineProfiler.status_values,
}
_SUMMARY_REPORT_BUILDERS = {
    NULLS: null_report,
    DATES: date_report,
    STATUSES: status_report,
}


def publish_report(report: str, rows: DataFrame, path: str) -> None:
    """Write the rows of one of the four reports in that report's text format."""
    if report == STATUSES:
        write_lines(rows.orderBy("value"), path)
    elif report == NULLS:
        write_report(rows.orderBy("column_name"), path)
    elif report == MISSING_COORDINATES:
        write_report(
            rows.select(F.lit("MissingCoordinatesRow").alias("item"), "row_index"), path
        )
    else:
        write_report(rows, path)


def run_profile(
    spark: SparkSession,
    profiler: LineProfiler,
    source: str,
    prefix: str,
    resume: bool = False,
    only: str | None = None,
) -> dict[str, str]:
    """Write all of a profiler's reports, or ``only`` one, and return their output folders keyed by report name.

    The input is scanned at most twice, concurrently: all summary reports share one aggregation,
    and the missing-coordinates report, which can be as large as the input, is a simple filter.
    """
    available = [
        report
        for report in _STANDALONE_REPORT_BUILDERS
        if report != STATUSES or profiler.status_column
    ]
    if only and only not in available:
        raise ValueError(f"Unknown report {only}; choose from {', '.join(available)}")
    paths = {report: f"{prefix}_{report}" for report in ([only] if only else available)}
    pending = [
        report
        for report, path in paths.items()
        if should_write_output(spark, path, resume)
    ]
    summary_reports = [
        report for report in pending if report in _SUMMARY_REPORT_BUILDERS
    ]

    def write_standalone(report: str) -> None:
        publish_report(
            report,
            _STANDALONE_REPORT_BUILDERS[report](profiler, read_lines(spark, source)),
            paths[report],
        )

    def write_from_summary() -> None:
        summary = materialize(
            profiler.summarize(profiler.cut(read_lines(spark, source)))
        )
        writes = (
            partial(
                publish_report,
                name,
                _SUMMARY_REPORT_BUILDERS[name](summary),
                paths[name],
            )
            for name in summary_reports
        )
        run_concurrently(spark, *writes)

    if len(summary_reports) > 1:
        standalone_writes = (
            partial(write_standalone, report)
            for report in pending
            if report not in summary_reports
        )
        run_concurrently(spark, write_from_summary, *standalone_writes)
    else:
        run_concurrently(
            spark, *(partial(write_standalone, report) for report in pending)
        )
    return paths


def run_profile_housing(
    spark: SparkSession,
    source: str,
    prefix: str,
    resume: bool = False,
    only: str | None = None,
) -> dict[str, str]:
    """Profile indexed housing lines into ``<prefix>_nulls``, ``_dates``, ``_missing_coords`` and ``_unique_val``."""
    return run_profile(spark, HOUSING_PROFILER, source, prefix, resume, only)


def run_profile_shooting(
    spark: SparkSession,
    source: str,
    prefix: str,
    resume: bool = False,
    only: str | None = None,
) -> dict[str, str]:
    """Profile indexed shooting lines into ``<prefix>_nulls``, ``_dates`` and ``_missing_coords``."""
    return run_profile(spark, SHOOTING_PROFILER, source, prefix, resume, only)


def read_profile(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read saved reports into a single DataFrame with ``report``, ``item`` and ``value`` columns."""

    def load_report(report: str, path: str) -> DataFrame:
        if report == STATUSES:
            rows = read_lines(spark, path).withColumn(
                "value", F.lit(None).cast("string")
            )
        else:
            rows = read_report(spark, path)
        return rows.select(F.lit(report), "*").toDF("report", "item", "value")

    return reduce(
        DataFrame.union, (load_report(report, path) for report, path in paths.items())
    )
