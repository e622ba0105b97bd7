"""Column profiling for arbitrary tables.

Each profile scans a table once. Columns are unpivoted, keyed by a small integer id, and aggregated
map-side, so even a heavily skewed value is shuffled only once per task.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from civicprep.frames import create_small_dataframe
from civicprep.functions.dates import classify_date_parse, to_date
from civicprep.functions.text import (
    collection_literal,
    is_missing,
    label,
    named,
    null_if_missing,
    shape,
    trim,
)
from civicprep.operators.keyed import top_per_group
from civicprep.operators.projection import select_with_pushdown_barrier

TYPE_COVERAGE_PERCENT = 95

_MICROSECONDS_PER_DAY = 86_400_000_000


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return [name for name, data_type in df.dtypes if data_type == "string"]


def stack_columns(columns: Sequence[str]) -> Column:
    """Return a generator that unpivots columns into rows of zero-based ``column_id`` and ``value``."""
    return F.posexplode(F.array(*map(named, columns))).alias("column_id", "value")


def column_name_at(
    names: Sequence[str], position: str | Column = "column_id"
) -> Column:
    """Look up the name for a column id."""
    return F.get(collection_literal(list(names), "array<string>"), position)


class ColumnSet:
    """Selected columns from several named tables, numbered consecutively across tables by ``column_id``."""

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        columns: Mapping[str, Sequence[str]] | None = None,
    ):
        """Select the given ``columns`` of each table, defaulting to its string columns."""
        self.tables = tables
        self.columns = columns or {
            name: text_columns(df) for name, df in tables.items()
        }
        self._table_names = [table for table in tables for _ in self.columns[table]]
        self._column_names = [
            column for table in tables for column in self.columns[table]
        ]

    def first_id(self, table: str) -> int:
        """Return the id of a table's first selected column."""
        return self._table_names.index(table)

    def cells(self) -> DataFrame:
        """Unpivot the selected columns into ``column_id`` and ``value``. They must all have the same type."""
        unpivoted_dfs = (
            df.select(stack_columns(self.columns[table])).withColumn(
                "column_id", F.col("column_id") + self.first_id(table)
            )
            for table, df in self.tables.items()
            if self.columns[table]
        )
        return reduce(DataFrame.union, unpivoted_dfs)

    def complete(self, stats: DataFrame, count_cols: Sequence[str]) -> DataFrame:
        """Add a row for each column of an empty table, with 0 in ``count_cols`` and null elsewhere."""
        ids = [(column_id,) for column_id in range(len(self._column_names))]
        ids_df = create_small_dataframe(stats.sparkSession, ids, "column_id int")
        return ids_df.join(stats, "column_id", "left").fillna(0, list(count_cols))

    def with_names(self, df: DataFrame) -> DataFrame:
        """Replace ``column_id`` with leading ``table_name`` and ``column_name`` columns."""
        names = column_name_at(self._table_names).alias("table_name"), column_name_at(
            self._column_names
        ).alias("column_name")
        return df.select(*names, "*").drop("column_id")


def describe_text(columns: ColumnSet) -> DataFrame:
    """Compute row, missing and exact distinct counts, min and max values, and length statistics per column."""
    value_counts = (
        columns.cells()
        .groupBy("column_id", null_if_missing("value").alias("value"))
        .count()
    )
    row_count = F.col("count")
    length = F.length("value")
    summary = value_counts.groupBy("column_id").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(F.when(F.isnull("value"), row_count)).alias("missing_count"),
        F.count("value").alias("distinct_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
        (
            F.sum(length * row_count) / F.sum(F.when(length.isNotNull(), row_count))
        ).alias("mean_length"),
    )
    return columns.with_names(
        columns.complete(summary, ["row_count", "missing_count", "distinct_count"])
    )


def top_labels(columns: ColumnSet, top_n: int = 10) -> DataFrame:
    """Return the most frequent labels in each column, with their share of its non-missing values."""
    value_counts = (
        columns.cells().groupBy("column_id", label("value").alias("value")).count()
    )
    # Missing values get a null count instead of being filtered out, so both branches below share one scan.
    value_counts = value_counts.withColumn(
        "value_count", F.when(F.isnotnull("value"), F.col("count"))
    )
    totals = value_counts.groupBy("column_id").agg(F.sum("value_count").alias("total"))
    top = top_per_group(
        value_counts,
        ["column_id"],
        [F.desc_nulls_last("value_count"), "value"],
        top_n,
        "value_rank",
    )
    top = top.where(F.isnotnull("value")).join(totals, "column_id")
    share = (F.col("value_count") / F.col("total")).alias("share")
    return columns.with_names(
        top.select("column_id", "value_rank", "value", "value_count", share)
    )


def infer_types(columns: ColumnSet) -> DataFrame:
    """Count each column's values by type and infer the first type that meets ``TYPE_COVERAGE_PERCENT``.

    Digit strings with a leading zero count as text, because a cast would change codes such as postcodes.
    """
    types = ("boolean", "integer", "decimal", "date", "text")
    value = F.col("value")
    type_id = (
        F.when(value.isin("true", "false", "y", "n"), types.index("boolean"))
        .when(value.rlike(r"\A-?(?:0|[1-9][0-9]*+)\z"), types.index("integer"))
        .when(value.rlike(r"\A-?[0-9]++\.[0-9]++\z"), types.index("decimal"))
        .when(F.isnotnull("day"), types.index("date"))
        .otherwise(types.index("text"))
    )
    # Values longer than "false" that sort after the digits are always text, so collapse them to reduce the shuffle.
    is_text = (value > ":") & (F.octet_length(trim(value)) > len("false"))
    value_counts = (
        columns.cells()
        .groupBy("column_id", F.when(is_text, "text").otherwise(value).alias("value"))
        .count()
    )
    labels = select_with_pushdown_barrier(
        value_counts, "column_id", "count", value=label(value)
    ).where(value.isNotNull())
    value_counts = select_with_pushdown_barrier(
        labels, "*", day=to_date(value)
    ).withColumn("type_id", type_id)
    count_cols = [f"{name}_count" for name in types]
    totals = value_counts.groupBy("column_id").agg(
        *(
            F.sum(F.when(F.col("type_id") == i, F.col("count"))).alias(name)
            for i, name in enumerate(count_cols)
        )
    )
    booleans, integers, decimals, dates, texts = map(F.col, count_cols)
    non_missing_count = booleans + integers + decimals + dates + texts
    inferred = F.when(non_missing_count == 0, "empty")
    for name, match_count in zip(
        types, (booleans, integers, integers + decimals, dates)
    ):
        inferred = inferred.when(
            match_count * 100 >= non_missing_count * TYPE_COVERAGE_PERCENT, name
        )
    return columns.with_names(
        columns.complete(totals, count_cols).withColumn(
            "inferred_type", inferred.otherwise("text")
        )
    )


def value_shapes(columns: ColumnSet) -> DataFrame:
    """Count each column's values by format pattern, with the minimum value as an example of each pattern."""
    value_counts = (
        columns.cells()
        .where(~is_missing("value"))
        .groupBy("column_id", "value")
        .count()
    )
    by_pattern = value_counts.groupBy("column_id", shape("value").alias("shape"))
    return columns.with_names(
        by_pattern.agg(
            F.sum("count").alias("value_count"), F.min("value").alias("example")
        )
    )


def audit_dates(columns: ColumnSet) -> DataFrame:
    """Count each column's values by date parsing outcome. Each distinct string is parsed only once."""
    value_counts = columns.cells().groupBy("column_id", "value").count()
    parsed = select_with_pushdown_barrier(value_counts, "*", day=to_date("value"))
    return columns.with_names(
        parsed.groupBy(
            "column_id", classify_date_parse("value", "day").alias("kind")
        ).agg(
            F.sum("count").alias("value_count"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )


def _missing_value_aggregates() -> list[Column]:
    total = F.count("*")
    missing = F.count_if(is_missing("value"))
    return [
        total.alias("row_count"),
        missing.alias("missing_count"),
        (missing / total).alias("missing_share"),
    ]


def missing_rates(columns: ColumnSet) -> DataFrame:
    """Compute the row count, missing count and missing rate per column. The rate is null for an empty table."""
    stats = columns.cells().groupBy("column_id").agg(*_missing_value_aggregates())
    return columns.with_names(columns.complete(stats, ["row_count", "missing_count"]))


def missing_rates_by(df: DataFrame, group_name: str, group_expr: Column) -> DataFrame:
    """Compute the row count, missing count and missing rate per group and string column."""
    columns = text_columns(df)
    unpivoted = df.withColumn(group_name, group_expr).select(
        group_name, stack_columns(columns)
    )
    stats = unpivoted.groupBy(group_name, "column_id").agg(*_missing_value_aggregates())
    return stats.withColumn("column_id", column_name_at(columns)).withColumnRenamed(
        "column_id", "column_name"
    )


def missing_patterns(df: DataFrame) -> DataFrame:
    """Count rows by the set of string columns in which they have missing values."""
    columns = text_columns(df)
    pattern_counts = df.groupBy(
        F.transform(F.array(*map(named, columns)), is_missing).alias("gaps")
    ).count()
    missing_cols = F.filter(
        F.lit(columns), lambda _name, position: F.get("gaps", position)
    )
    return pattern_counts.select(
        F.array_join(missing_cols, ",").alias("missing_columns"),
        F.size(missing_cols).alias("column_count"),
        F.col("count").alias("row_count"),
        (F.col("count") / df.select(F.count("*")).scalar()).alias("share"),
    )


def profile_dependencies(labels: DataFrame) -> DataFrame:
    """Measure the approximate functional dependency for each ordered pair of columns.

    Among rows where both values are non-null, ``strength`` is the fraction that have the most frequent
    dependent value for their determinant; 1 is an exact functional dependency. Identical rows are
    aggregated before being exploded into column pairs, and each pair is counted once for both directions.
    """
    columns = labels.columns
    num_cols = len(columns)
    pair_ids = F.lit(
        [
            first * num_cols + second
            for first, second in combinations(range(num_cols), 2)
        ]
    )
    first_id = F.floor(F.col("pair") / num_cols).cast("int")
    second_id = F.col("pair") % num_cols

    row_counts = labels.groupBy(F.array(*map(named, columns)).alias("labels")).count()
    pairs = row_counts.withColumn("pair", F.explode(pair_ids))
    pairs = pairs.select(
        "pair",
        F.get("labels", first_id).alias("a"),
        F.get("labels", second_id).alias("b"),
        "count",
    )
    joint_counts = (
        pairs.dropna().groupBy("pair", "a", "b").agg(F.sum("count").alias("count"))
    )
    directed_pairs = F.stack(
        F.lit(2), "pair", "a", second_id * num_cols + first_id, "b"
    ).alias("pair", "value")
    per_value = joint_counts.select(directed_pairs, "count").groupBy("pair", "value")
    per_value = per_value.agg(
        F.sum("count").alias("rows"), F.max("count").alias("agreeing")
    ).drop("value")

    zero_counts = [
        (first * num_cols + second, 0, 0)
        for first, second in permutations(range(num_cols), 2)
    ]
    per_pair = per_value.union(
        create_small_dataframe(
            labels.sparkSession, zero_counts, per_value.schema.toDDL()
        )
    ).groupBy("pair")
    return per_pair.agg(
        F.sum("rows").alias("row_count"), F.sum("agreeing").alias("agreeing_count")
    ).select(
        column_name_at(columns, first_id).alias("determinant"),
        column_name_at(columns, second_id).alias("dependent"),
        "row_count",
        "agreeing_count",
        F.try_divide("agreeing_count", "row_count").alias("strength"),
    )


def _to_calendar_date(value: Column, data_type: DataType) -> Column | None:
    """Convert a date or timestamp to a date, independent of the session time zone. Return None for other types."""
    if isinstance(data_type, TimestampType):
        micros = F.unix_micros(value)
        midnight = micros - F.pmod(micros, _MICROSECONDS_PER_DAY)
        return F.date_from_unix_date((midnight / _MICROSECONDS_PER_DAY).cast("int"))
    return (
        value.cast("date")
        if isinstance(data_type, DateType | TimestampNTZType)
        else None
    )


def describe_typed(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, missing and exact distinct counts for columns of any type, plus date ranges for temporal ones.

    Values are unpivoted into one slot column per data type, so they are compared without casting to string.
    Each column is scanned separately, which reads no more of a columnar file than a single full scan.
    """
    columns = ColumnSet(tables, {name: df.columns for name, df in tables.items()})
    types = list(
        dict.fromkeys(field.dataType for df in tables.values() for field in df.schema)
    )
    slots = [f"slot_{i}" for i in range(len(types))]

    def unpivot_column(df: DataFrame, column_id: int, field: StructField) -> DataFrame:
        value = (
            null_if_missing(named(field.name))
            if isinstance(field.dataType, StringType)
            else named(field.name)
        )
        exprs = (
            value if slot_type == field.dataType else F.lit(None).cast(slot_type)
            for slot_type in types
        )
        return df.select(
            F.lit(column_id).alias("column_id"),
            *(expr.alias(slot) for expr, slot in zip(exprs, slots)),
        )

    unpivoted_dfs = (
        unpivot_column(df, column_id, field)
        for table, df in tables.items()
        for column_id, field in enumerate(df.schema, start=columns.first_id(table))
    )
    value_counts = (
        reduce(DataFrame.union, unpivoted_dfs).groupBy("column_id", *slots).count()
    )
    has_value = F.greatest(F.lit(False), *map(F.isnotnull, slots))
    dates = (
        _to_calendar_date(F.col(slot), data_type)
        for slot, data_type in zip(slots, types)
    )
    date = F.coalesce(
        *(date for date in dates if date is not None), F.lit(None).cast("date")
    )
    summary = value_counts.groupBy("column_id").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(~has_value, F.col("count"))).alias("missing_count"),
        F.count_if(has_value).alias("distinct_count"),
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
    )
    return columns.with_names(
        columns.complete(summary, ["row_count", "missing_count", "distinct_count"])
    )
