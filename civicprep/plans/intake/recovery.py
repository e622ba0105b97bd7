"""Recover housing records that quote repair drops or the cleaning job parses incorrectly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicprep.functions.fields import unwrap
from civicprep.functions.text import remove_substring
from civicprep.operators.encoding import Codes
from civicprep.operators.multiline import merge_multiline_records
from civicprep.operators.ragged import with_placeholder_index
from civicprep.operators.realignment import realign
from civicprep.plans.codes import SEVERITY_CODES
from civicprep.plans.exports import (
    CLEANED_HOUSING_COLUMNS,
    NUMBERED_HOUSING,
    RAW_HOUSING,
    build_housing_cleaning_rules,
)
from civicprep.plans.intake.loading import csv_error_reason, with_fields
from civicprep.plans.prepare.cleaned import clean_raw_housing_lines
from civicprep.session import run_concurrently
from civicprep.sources.folders import materialize, require_paths_absent
from civicprep.sources.lines import read_delivery, write_csv, write_lines
from civicprep.sources.tables import write_table


def reassemble_housing_records(delivery: DataFrame) -> DataFrame:
    """Merge multiline housing records and drop headers. A line that begins with an ID always starts a new record."""
    is_record_start = RAW_HOUSING.is_header() | F.col("line").rlike(r"\A[0-9]++,")
    return merge_multiline_records(delivery, is_record_start).where(
        ~RAW_HOUSING.is_header("record")
    )


def run_rejoin_housing(spark: SparkSession, source: str, prefix: str) -> DataFrame:
    """Write the raw housing records, one per line and in source order, to ``<prefix>_rejoined``."""
    path = f"{prefix}_rejoined"
    require_paths_absent(spark, path)
    records = materialize(reassemble_housing_records(read_delivery(spark, source)))
    write_lines(records.orderBy("line_pos").select("record"), path)
    return records


def run_realign_housing(spark: SparkSession, source: str, prefix: str) -> None:
    """Realign shifted fields in numbered housing lines and write them to ``<prefix>_realigned`` for cleaning."""
    path = f"{prefix}_realigned"
    require_paths_absent(spark, path)
    write_lines(
        realign(read_delivery(spark, source), NUMBERED_HOUSING).select("line"), path
    )


def run_clean_housing_lossless(
    spark: SparkSession, source: str, prefix: str, severities: Codes = SEVERITY_CODES
) -> DataFrame:
    """Parse raw housing records as strict CSV, clean them and write them to ``<prefix>_lossless``.

    Malformed records are quarantined in ``<prefix>_malformed``. Returns the cleaned rows with a
    ``recovered`` flag marking those that quote repair would lose.
    """
    output_path = f"{prefix}_lossless"
    quarantine_path = f"{prefix}_malformed"
    require_paths_absent(spark, output_path, quarantine_path)
    delivery = read_delivery(spark, source)
    config = build_housing_cleaning_rules(severities)

    reassembled = reassemble_housing_records(delivery).select(
        "file_name", "line_pos", F.col("record").alias("line")
    )
    records = with_fields(materialize(reassembled))
    error = csv_error_reason(RAW_HOUSING)
    unquoted_line = F.lower(
        F.array_join(
            F.transform("fields", lambda field: remove_substring(unwrap(field), ",")),
            ",",
        )
    )
    lines = with_placeholder_index(
        records.where(error.isNull()).select(unquoted_line.alias("line"))
    )
    rejected = records.where(error.isNotNull()).select(
        "file_name", "line_pos", error.alias("reason"), "line"
    )

    csv_rows = config.finish(config.values(lines)).withColumn("as_csv", F.lit(True))
    repaired_rows = clean_raw_housing_lines(delivery, config).withColumn(
        "as_csv", F.lit(False)
    )
    rows = csv_rows.union(repaired_rows).groupBy(*CLEANED_HOUSING_COLUMNS)
    rows = rows.agg(
        F.bool_or("as_csv").alias("found"), F.bool_and("as_csv").alias("recovered")
    )

    def write_cleaned() -> DataFrame:
        cleaned = materialize(rows.where("found").drop("found"))
        write_csv(cleaned.drop("recovered"), output_path)
        return cleaned

    return run_concurrently(
        spark, write_cleaned, lambda: write_table(rejected, quarantine_path)
    )[0]
