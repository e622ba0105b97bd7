"""Audit the outcome (``fate``) of every raw line: kept, deduplicated or dropped with a reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicprep.functions.fields import quote_segments
from civicprep.operators.cleaning import CleaningConfig, all_present, lowercase
from civicprep.operators.encoding import Codes
from civicprep.operators.joins import join_lookup
from civicprep.operators.ragged import (
    REPAIRABLE_SEGMENTS,
    repair_quotes,
    parse_lines,
    with_placeholder_index,
)
from civicprep.plans.codes import SEVERITY_CODES
from civicprep.plans.exports import (
    RAW_HOUSING,
    RAW_SHOOTING,
    SHOOTING_CLEANING_RULES,
    build_housing_cleaning_rules,
)
from civicprep.sources.folders import materialize, require_paths_absent, scratch_scope
from civicprep.sources.lines import read_delivery
from civicprep.sources.tables import write_tables


def run_housing_fates(
    spark: SparkSession, source: str, prefix: str, severities: Codes = SEVERITY_CODES
) -> DataFrame:
    """Write each raw housing line's outcome to ``<prefix>_fates``, and the dropped lines to ``<prefix>_dropped``."""
    is_unrepairable = ~quote_segments("line").isin(*REPAIRABLE_SEGMENTS)
    drop_reason = F.when(RAW_HOUSING.is_header(), "header").when(
        is_unrepairable, "bad_quotes"
    )
    lines = read_delivery(spark, source).withColumns(
        {"raw_line": F.col("line"), "fate": drop_reason}
    )
    return _audit_line_outcomes(
        lowercase(repair_quotes(lines), ["line"]),
        build_housing_cleaning_rules(severities),
        prefix,
    )


def run_shooting_fates(spark: SparkSession, source: str, prefix: str) -> DataFrame:
    """Write each raw shooting line's outcome to ``<prefix>_fates``, and the dropped lines to ``<prefix>_dropped``."""
    drop_reason = F.when(RAW_SHOOTING.is_header(), "header")
    lines = read_delivery(spark, source).withColumns(
        {"raw_line": F.col("line"), "fate": drop_reason}
    )
    return _audit_line_outcomes(lines, SHOOTING_CLEANING_RULES, prefix)


def _audit_line_outcomes(
    lines: DataFrame, config: CleaningConfig, prefix: str
) -> DataFrame:
    outcomes_path = f"{prefix}_fates"
    dropped_path = f"{prefix}_dropped"
    require_paths_absent(lines.sparkSession, outcomes_path, dropped_path)
    with scratch_scope(lines.sparkSession):
        classified = materialize(_classify_lines(lines, config))
        dropped = classified.where(F.col("fate") != "header").select(
            "file_name", "line_pos", "fate", "line"
        )
        return write_tables(
            {outcomes_path: _mark_duplicates(classified), dropped_path: dropped}
        )[0]


def _classify_lines(lines: DataFrame, config: CleaningConfig) -> DataFrame:
    """Apply the cleaning job's rules, setting ``fate`` for dropped lines and ``row_text`` for valid ones."""
    audit_columns = ("line_pos", "file_name", "raw_line", "fate")
    normalized = config.tidy(
        parse_lines(with_placeholder_index(lines), config.layout, *audit_columns),
        *audit_columns,
        "width",
    )
    has_too_few_fields = F.col("width") < config.layout.width
    drop_reason = F.when(has_too_few_fields, "short").when(
        ~all_present(config.required), "no_coordinates"
    )
    return normalized.withColumn("fate", F.coalesce("fate", drop_reason)).select(
        "line_pos",
        "file_name",
        "fate",
        F.when(F.isnull("fate"), config.sort_text()).alias("row_text"),
        F.when(F.isnotnull("fate"), F.col("raw_line")).alias("line"),
    )


def _mark_duplicates(classified: DataFrame) -> DataFrame:
    """Mark the first valid line for each ``row_text`` as kept and the rest as its duplicates."""
    valid = classified.where(F.isnull("fate"))
    dropped = classified.where(F.isnotnull("fate"))
    first_positions = valid.groupBy("row_text").agg(F.min("line_pos").alias("kept_pos"))
    outcome = F.when(F.col("line_pos") == F.col("kept_pos"), "kept").otherwise(
        "duplicate"
    )
    marked = join_lookup(valid, first_positions, ["row_text"]).withColumn(
        "fate", outcome
    )
    return marked.unionByName(dropped, allowMissingColumns=True).select(
        "line_pos", "file_name", "fate", "kept_pos"
    )
