"""Historical month-end backlog of unresolved violations and its median age.

Violations are not exploded into a row per pending month. They are first aggregated by inspection date and closing
month, so later steps scale with the date range rather than the number of violations. The exact median is then found
in two steps: first its cohort (inspection month), then the day within that month.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicprep.functions.dates import date_literal, to_date
from civicprep.functions.text import ColumnOrName, label
from civicprep.operators.joins import null_safe_join
from civicprep.plans.codes import CLOSED, OPEN
from civicprep.plans.records import class_code, deduplicate_violations, open_code
from civicprep.sources.folders import materialize

SNAPSHOT_DAY = date(2025, 3, 31)

_GROUP_KEYS = ("borough", "class_code")


def _month_number(day: ColumnOrName) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def _month_end(month_column: str) -> Column:
    year = (F.col(month_column) / 12).cast("int")
    month = F.col(month_column) % 12 + 1
    return F.last_day(F.make_date(year, month, F.lit(1)))


def _count_monthly_changes(violations: DataFrame, last_month: Column) -> DataFrame:
    """Count the violations ``opened`` and ``closed`` in each ``month``, per group and ``inspected`` date."""
    deduplicated_df = deduplicate_violations(
        violations.where(open_code().isin(OPEN, CLOSED)),
        borough=label("borough"),
        class_code=class_code(),
        inspected=to_date("inspection_date"),
        is_open=open_code() == OPEN,
        closing_day=F.when(open_code() == CLOSED, to_date("current_status_date")),
    )
    valid_df = deduplicated_df.where(
        F.col("is_open") | (F.col("closing_day") >= F.col("inspected"))
    )
    event_months = F.posexplode(
        F.array(_month_number("inspected"), _month_number("closing_day"))
    ).alias("end", "month")
    events = valid_df.select(*_GROUP_KEYS, "inspected", event_months).where(
        F.col("month") <= last_month
    )
    return events.groupBy(
        *_GROUP_KEYS, _month_number("inspected").alias("cohort"), "inspected", "month"
    ).agg(
        F.count_if(F.col("end") == 0).alias("opened"),
        F.count_if(F.col("end") == 1).alias("closed"),
    )


def _build_backlog_intervals(
    monthly_changes: DataFrame, last_month: Column, *keys: str
) -> DataFrame:
    """Return the month intervals [``since``, ``until``] with a constant ``pending`` count, per group and ``keys``."""
    net_changes = monthly_changes.groupBy(*_GROUP_KEYS, *keys, "month").agg(
        F.sum(F.col("opened") - F.col("closed")).alias("change")
    )
    month_window = Window.partitionBy(*_GROUP_KEYS, *keys).orderBy("month")
    intervals = net_changes.select(
        *_GROUP_KEYS,
        *keys,
        F.col("month").alias("since"),
        F.coalesce(F.lead("month").over(month_window) - 1, last_month).alias("until"),
        F.sum("change").over(month_window).alias("pending"),
    )
    return intervals.where(F.col("pending") > 0)


def _select_row_at_rank(counts: DataFrame, order_column: str) -> DataFrame:
    """Select the row with the ``rank``-th newest violation per group and month, making ``rank`` relative to that row."""
    recency_window = Window.partitionBy(*_GROUP_KEYS, "month").orderBy(
        F.desc(order_column)
    )
    preceding_count = F.sum("pending").over(recency_window) - F.col("pending")
    return counts.withColumn("rank", F.col("rank") - preceding_count).where(
        F.col("rank").between(1, F.col("pending"))
    )


def _compute_backlog_medians(
    monthly_changes: DataFrame, last_month: Column
) -> DataFrame:
    """Compute the ``backlog`` size and median ``inspected`` date for each group and month with a backlog."""
    cohorts = _build_backlog_intervals(
        monthly_changes, last_month, "cohort"
    ).withColumn("month", F.explode(F.sequence("since", "until")))
    cohorts = cohorts.withColumn(
        "backlog", F.sum("pending").over(Window.partitionBy(*_GROUP_KEYS, "month"))
    )
    median_cohorts = _select_row_at_rank(
        cohorts.withColumn("rank", F.ceil(F.col("backlog") / 2)), "cohort"
    )
    intervals_by_day = _build_backlog_intervals(
        monthly_changes, last_month, "cohort", "inspected"
    )
    intervals_by_day = null_safe_join(
        intervals_by_day,
        median_cohorts.drop("since", "until", "pending"),
        [*_GROUP_KEYS, "cohort"],
        "inner",
    )
    medians = _select_row_at_rank(
        intervals_by_day.where(F.col("month").between(F.col("since"), F.col("until"))),
        "inspected",
    )
    return medians.select(*_GROUP_KEYS, "month", "backlog", "inspected")


def monthly_backlog(violations: DataFrame, as_of: date = SNAPSHOT_DAY) -> DataFrame:
    """Compute the backlog per borough, class and month, from the group's first inspection to the month of ``as_of``.

    A violation is pending from its inspection until the day before it closes. Violations are excluded if they are undated,
    neither open nor closed, or closed without a date or before their inspection. Even counts use the lower median age.
    """
    last_month = _month_number(date_literal(as_of))
    monthly_changes = materialize(_count_monthly_changes(violations, last_month))
    first_months = monthly_changes.groupBy(*_GROUP_KEYS).agg(
        F.min("cohort").alias("first")
    )
    month_spine = first_months.select(
        *_GROUP_KEYS, F.explode(F.sequence("first", last_month)).alias("month")
    )
    metrics = month_spine.unionByName(
        monthly_changes.drop("cohort", "inspected"), allowMissingColumns=True
    )
    metrics = metrics.unionByName(
        _compute_backlog_medians(monthly_changes, last_month), allowMissingColumns=True
    )
    return metrics.groupBy(*_GROUP_KEYS, _month_end("month").alias("month_end")).agg(
        *(
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("opened", "closed", "backlog")
        ),
        F.max(F.datediff(_month_end("month"), "inspected")).alias("median_age_days"),
    )
