"""Pruning of sparse columns based on their missing-value rates."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from civicprep.frames import create_small_dataframe
from civicprep.functions.text import named, null_if_missing
from civicprep.operators.column_stats import ColumnSet, missing_rates
from civicprep.operators.projection import transform_text_columns
from civicprep.session import run_concurrently
from civicprep.sources.folders import require_paths_absent
from civicprep.sources.tables import write_table

MAX_MISSING_SHARE = 0.05

_DECISION_SCHEMA = "table_name string, column_name string, missing_share double, kept boolean, narrowed_rows bigint"


def _select_and_deduplicate(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return transform_text_columns(
        df.select(*map(named, columns)), columns, null_if_missing
    ).distinct()


def write_pruned_tables(
    tables: Mapping[str, DataFrame], output: str, max_share: float = MAX_MISSING_SHARE
) -> DataFrame:
    """Select each table's sufficiently complete text columns, deduplicate, and write to ``<output>/<table>``.

    Returns the keep/drop decision for every text column. Tables with no retained columns are not written.
    """
    spark = next(iter(tables.values())).sparkSession
    require_paths_absent(spark, *(f"{output}/{table}" for table in tables))
    profile = missing_rates(ColumnSet(tables)).select(
        "table_name", "column_name", "missing_share"
    )
    missing_shares = {
        (table, column): share for table, column, share in profile.collect()
    }
    retained_columns = {
        key
        for key, share in missing_shares.items()
        if share is not None and share <= max_share
    }

    def prune_and_write(table: str) -> int:
        columns = [
            name for name in tables[table].columns if (table, name) in retained_columns
        ]
        return (
            write_table(
                _select_and_deduplicate(tables[table], columns), f"{output}/{table}"
            ).count()
            if columns
            else 0
        )

    row_counts = dict(
        zip(
            tables,
            run_concurrently(
                spark, *(partial(prune_and_write, table) for table in tables)
            ),
        )
    )
    decisions = [
        (*key, share, key in retained_columns, row_counts[key[0]])
        for key, share in missing_shares.items()
    ]
    return create_small_dataframe(spark, decisions, _DECISION_SCHEMA)
