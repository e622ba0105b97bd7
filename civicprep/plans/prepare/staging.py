"""Staging jobs that repair and index raw lines for downstream profiling and cleaning.

Each job returns its output folder. With ``resume``, a completed output is skipped instead of raising an error.
"""

from pyspark.sql import DataFrame, SparkSession

from civicprep.operators.cleaning import lowercase
from civicprep.operators.numbering import prepend_row_index
from civicprep.operators.ragged import (
    REPAIRABLE_SEGMENTS,
    drop_header_lines,
    filter_by_quote_segments,
    quote_histogram,
    repair_quotes,
)
from civicprep.plans.exports import RAW_HOUSING, RAW_SHOOTING
from civicprep.sources.folders import require_paths_absent, should_write_output
from civicprep.sources.lines import read_lines, read_numbered, write_lines, write_report


def repair_housing(raw: DataFrame) -> DataFrame:
    """Make raw housing lines safe to split on commas, and lowercase them. Requires no shuffle.

    Drops headers and keeps only lines with no quotes or exactly one quoted segment.
    """
    repairable = filter_by_quote_segments(
        drop_header_lines(raw, RAW_HOUSING), REPAIRABLE_SEGMENTS
    )
    return lowercase(repair_quotes(repairable), ["line"])


def shooting_data_lines(raw: DataFrame) -> DataFrame:
    """Return the raw shooting lines without their headers. They need no repair."""
    return drop_header_lines(raw, RAW_SHOOTING)


def find_lines_to_rewrite(raw: DataFrame) -> DataFrame:
    """Return the raw housing lines with exactly one quoted segment, unchanged."""
    return filter_by_quote_segments(drop_header_lines(raw, RAW_HOUSING), [3]).select(
        "line"
    )


def run_inspect_quotes(spark: SparkSession, source: str, prefix: str) -> None:
    """Write the raw housing quote-segment histogram to ``<prefix>_segments`` and lines to rewrite to ``_quoted``."""
    histogram_path = f"{prefix}_segments"
    quoted_lines_path = f"{prefix}_quoted"
    require_paths_absent(spark, histogram_path, quoted_lines_path)
    raw = read_lines(spark, source)
    write_report(
        quote_histogram(drop_header_lines(raw, RAW_HOUSING)).orderBy("segments"),
        histogram_path,
    )
    write_lines(find_lines_to_rewrite(raw), quoted_lines_path)


def run_preprocess_housing(
    spark: SparkSession, source: str, prefix: str, resume: bool = False
) -> str:
    """Write the repaired housing lines to ``<prefix>_preprocessed``."""
    path = f"{prefix}_preprocessed"
    if should_write_output(spark, path, resume):
        write_lines(repair_housing(read_lines(spark, source)), path)
    return path


def run_index_housing(
    spark: SparkSession, source: str, prefix: str, resume: bool = False
) -> str:
    """Repair raw housing lines, index them in source order and write them to ``<prefix>_indexed``."""
    path = indexed_path(prefix)
    if should_write_output(spark, path, resume):
        write_lines(
            prepend_row_index(read_numbered(spark, source, repair_housing)).select(
                "line"
            ),
            path,
        )
    return path


def run_index_shooting(
    spark: SparkSession, source: str, prefix: str, resume: bool = False
) -> str:
    """Index raw shooting lines in source order and write them to ``<prefix>_indexed``."""
    path = indexed_path(prefix)
    if should_write_output(spark, path, resume):
        write_lines(
            prepend_row_index(read_numbered(spark, source, shooting_data_lines)).select(
                "line"
            ),
            path,
        )
    return path


def indexed_path(prefix: str) -> str:
    """Return the staging path for indexed lines."""
    return f"{prefix}_indexed"
