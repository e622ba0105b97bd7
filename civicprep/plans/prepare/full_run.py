"""Resumable end-to-end pipeline for both exports."""

from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicprep.frames import compute_content_digest
from civicprep.operators.encoding import Codes
from civicprep.plans.codes import SEVERITY_CODES
from civicprep.plans.prepare.cleaned import run_clean_housing, run_clean_shooting
from civicprep.plans.prepare.reports import run_profile_housing, run_profile_shooting
from civicprep.plans.prepare.staging import (
    indexed_path,
    run_index_housing,
    run_index_shooting,
    run_preprocess_housing,
)
from civicprep.session import run_concurrently
from civicprep.sources import folders
from civicprep.sources.lines import list_files

STAGES = (
    "preprocess_housing",
    "index_housing",
    "profile_housing",
    "clean_housing",
    "index_shooting",
    "profile_shooting",
    "clean_shooting",
)
OUTPUTS = (
    "housing_preprocessed",
    "housing_nulls",
    "housing_dates",
    "housing_missing_coords",
    "housing_unique_val",
    "housing_cleaned",
    "shooting_nulls",
    "shooting_dates",
    "shooting_missing_coords",
    "shooting_cleaned",
)


def run_prepare_all(
    spark: SparkSession,
    housing_source: str,
    shooting_source: str,
    output: str,
    stages: Collection[str] = STAGES,
    severities: Codes = SEVERITY_CODES,
) -> None:
    """Process both raw exports into the ten outputs, one folder each under ``output``.

    The indexed lines are also staged there. Outputs completed by an earlier run are skipped; if any
    source file or status code has changed since, the run fails. ``stages`` selects a subset of stages;
    profiling and cleaning require their export's index stage to have run. Independent stages run
    concurrently, and a failure in any of them fails the run.
    """
    if unknown_stages := set(stages) - set(STAGES):
        raise ValueError(f"Unknown stages: {', '.join(sorted(unknown_stages))}")
    _register_run_inputs(spark, output, severities, housing_source, shooting_source)
    housing_prefix = f"{output}/housing"
    shooting_prefix = f"{output}/shooting"
    jobs = {
        "preprocess_housing": partial(
            run_preprocess_housing, spark, housing_source, housing_prefix
        ),
        "index_housing": partial(
            run_index_housing, spark, housing_source, housing_prefix
        ),
        "profile_housing": partial(
            run_profile_housing, spark, indexed_path(housing_prefix), housing_prefix
        ),
        "clean_housing": partial(
            run_clean_housing,
            spark,
            indexed_path(housing_prefix),
            housing_prefix,
            severities=severities,
        ),
        "index_shooting": partial(
            run_index_shooting, spark, shooting_source, shooting_prefix
        ),
        "profile_shooting": partial(
            run_profile_shooting, spark, indexed_path(shooting_prefix), shooting_prefix
        ),
        "clean_shooting": partial(
            run_clean_shooting, spark, indexed_path(shooting_prefix), shooting_prefix
        ),
    }

    def run_stages(*names: str) -> None:
        run_concurrently(
            spark,
            *(partial(jobs[name], resume=True) for name in names if name in stages),
        )

    def run_dataset(dataset: str) -> None:
        run_stages(f"index_{dataset}")
        run_stages(f"profile_{dataset}", f"clean_{dataset}")

    run_concurrently(
        spark,
        partial(run_dataset, "housing"),
        partial(run_dataset, "shooting"),
        partial(run_stages, "preprocess_housing"),
    )


def _register_run_inputs(
    spark: SparkSession, output: str, severities: Codes, *sources: str
) -> None:
    """Write or validate the input manifest, so a run with different inputs cannot reuse stale outputs."""
    files_digest = compute_content_digest(
        reduce(DataFrame.union, (list_files(spark, source) for source in sources))
    )
    entries = [
        *(source.rstrip("/") for source in sources),
        f"files {files_digest}",
        f"status codes {severities.digest()}",
    ]
    folder = f"{output}/_sources"
    manifest = "".join(f"{entry}\n" for entry in entries)
    if not folders.exists(spark, folder):
        with folders.publishing(spark, folder) as staging_folder:
            folders.write_text_file(spark, f"{staging_folder}/paths", manifest)
    elif folders.read_text_file(spark, f"{folder}/paths") != manifest:
        raise FileExistsError(
            f"{output} holds outputs made from other sources, files or codes; see {folder}/paths"
        )


def read_outputs(spark: SparkSession, output: str) -> DataFrame:
    """Read every data line of a completed run into ``output`` and ``line`` columns."""
    lines = spark.read.text([f"{output}/{name}" for name in OUTPUTS]).select(
        F.substring_index(
            F.substring_index("_metadata.file_path", "/", -2), "/", 1
        ).alias("output"),
        F.col("value").alias("line"),
    )
    # Cleaned values are lowercase, so only a header can start with a column name.
    is_header = F.col("output").endswith("_cleaned") & F.substring_index(
        "line", ",", 1
    ).isin("Borough", "OCCUR_DATE")
    return lines.where(~is_header)
