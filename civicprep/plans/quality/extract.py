"""Sample the violations into an extract that is small enough for manual review."""

from pyspark.sql import DataFrame

from civicprep.functions.text import label
from civicprep.operators.sampling import stratified_sample
from civicprep.plans.records import class_code
from civicprep.sources.tables import write_table

SAMPLE_ONE_IN = 50


def publish_stratified_sample(
    violations: DataFrame, path: str, one_in: int = SAMPLE_ONE_IN
) -> DataFrame:
    """Write a deterministic sample stratified by borough and class, with all columns, and return it.

    Adds the stratum keys ``borough_label`` and ``class_code``, the ``stratum_size``, and the
    sampling ``weight`` that scales sample statistics up to the full table.
    """
    strata = {"borough_label": label("borough"), "class_code": class_code()}
    return write_table(
        stratified_sample(
            violations.withColumns(strata), list(strata), "violation_id", one_in
        ),
        path,
    )
