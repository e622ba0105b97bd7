"""Rankings, subtotals and trends per borough."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicprep.functions.dates import to_date
from civicprep.functions.text import label
from civicprep.operators.encoding import Codes
from civicprep.operators.keyed import top_per_group
from civicprep.operators.projection import select_with_pushdown_barrier
from civicprep.plans.analysis.alignment import overlapping_date_range
from civicprep.plans.codes import CLOSED, OPEN
from civicprep.plans.records import (
    class_code,
    deduplicate_violations,
    is_rent_impairing,
    open_code,
    with_severity,
)

PERCENTILES = (50, 90, 99)


def worst_streets(
    violations: DataFrame, severities: Codes, top_n: int = 20
) -> DataFrame:
    """Return the top streets in each borough, ranked by the total severity of their open violations."""
    street_keys = ["borough", "street_name"]
    open_violations = deduplicate_violations(
        with_severity(violations.where(open_code() == OPEN), severities),
        "building_id",
        "severity",
        impairs_rent=is_rent_impairing(),
        **{name: label(name) for name in street_keys},
    )
    streets = open_violations.dropna(subset=street_keys).groupBy(*street_keys)
    metrics = {
        "open_violations": F.count("*"),
        "buildings": F.count_distinct("building_id"),
        "rent_impairing": F.count_if("impairs_rent"),
        "severity_total": F.sum(F.greatest("severity", F.lit(0))),
    }
    streets = streets.agg(*(metric.alias(name) for name, metric in metrics.items()))
    sort_order = [F.desc("severity_total"), F.desc("open_violations"), "street_name"]
    top_streets = top_per_group(streets, ["borough"], sort_order, top_n, "street_rank")
    return top_streets.select("borough", "street_rank", "street_name", *metrics)


def build_severity_cube(violations: DataFrame, severities: Codes) -> DataFrame:
    """Build a cube of violations by borough, class and year, with the grouping ID in ``rollup_level``.

    Violations are pre-aggregated per building, so only those aggregates are expanded into the eight grouping sets.
    """
    dimensions = {
        "borough": label("borough"),
        "class_code": class_code(),
        "inspection_year": F.year(to_date("inspection_date")),
    }
    deduplicated = deduplicate_violations(
        with_severity(violations, severities),
        "building_id",
        is_open=open_code() == OPEN,
        rating=F.when(F.col("severity") >= 0, F.col("severity")),
        **dimensions,
    )
    building_totals = deduplicated.groupBy(*dimensions, "building_id").agg(
        F.count("*").alias("violations"),
        F.count_if("is_open").alias("open_violations"),
        F.sum("rating").alias("severity_total"),
        F.count("rating").alias("rated"),
    )
    cube = building_totals.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rollup_level"),
        F.sum("violations").alias("violations"),
        F.sum("open_violations").alias("open_violations"),
        F.count_distinct("building_id").alias("buildings"),
        F.try_divide(F.sum("severity_total"), F.sum("rated")).alias("mean_severity"),
    )
    return cube.select(
        "rollup_level",
        *dimensions,
        "violations",
        "open_violations",
        "buildings",
        "mean_severity",
    )


def compute_days_to_close_percentiles(violations: DataFrame) -> DataFrame:
    """Compute percentiles of the days from inspection to closure, per borough and class.

    Durations are whole days, so a histogram is both exact and smaller than a quantile sketch.
    """
    durations = deduplicate_violations(
        violations.where(open_code() == CLOSED),
        borough=label("borough"),
        class_code=class_code(),
        days=F.datediff(to_date("current_status_date"), to_date("inspection_date")),
    )
    group_keys = ["borough", "class_code"]
    histogram = durations.where(F.col("days") >= 0).groupBy(*group_keys, "days").count()
    group_window = Window.partitionBy(*group_keys)
    cumulative_percent = (
        100
        * F.sum("count").over(group_window.orderBy("days"))
        / F.sum("count").over(group_window)
    )
    percentiles = (
        F.min(F.when(F.col("reached") >= percent, F.col("days"))).alias(
            f"p{percent}_days"
        )
        for percent in PERCENTILES
    )
    cumulative = histogram.withColumn("reached", cumulative_percent)
    return cumulative.groupBy(*group_keys).agg(
        F.sum("count").alias("violations"), *percentiles
    )


def compute_monthly_trends(violations: DataFrame, shootings: DataFrame) -> DataFrame:
    """Count violations, victims and incidents per borough and month over the overlapping date range.

    Also adds rolling 12-month totals of violations and victims.
    """
    housing = select_with_pushdown_barrier(
        violations,
        "violation_id",
        borough=label("borough"),
        day=to_date("inspection_date"),
    )
    victims = select_with_pushdown_barrier(
        shootings, "incident_key", borough=label("boro"), day=to_date("occur_date")
    )
    start, end = overlapping_date_range(
        violations.select(to_date("inspection_date").alias("day")),
        shootings.select(to_date("occur_date").alias("day")),
    )
    events = housing.unionByName(victims, allowMissingColumns=True)
    events = events.where(F.col("day").between(start, end) & F.isnotnull("borough"))

    records = events.groupBy(
        "borough",
        F.trunc("day", "month").alias("month"),
        "violation_id",
        "incident_key",
    ).count()
    monthly_counts = records.groupBy("borough", "month").agg(
        F.count("violation_id").alias("violations"),
        F.sum(F.when(F.isnotnull("incident_key"), F.col("count")).otherwise(0)).alias(
            "victims"
        ),
        F.count("incident_key").alias("incidents"),
    )

    # Fill gaps: each row generates the empty months after it; a borough's first row also generates those before it.
    month_window = Window.partitionBy("borough").orderBy("month")
    span_start = F.when(
        F.row_number().over(month_window) == 1, F.trunc(start, "month")
    ).otherwise(F.col("month"))
    span_end = F.coalesce(
        F.add_months(F.lead("month").over(month_window), -1), F.trunc(end, "month")
    )
    spans = monthly_counts.withColumn(
        "span", F.sequence(span_start, span_end, F.expr("INTERVAL 1 MONTH"))
    )
    has_events = F.col("month_start") == F.col("month")
    count_columns = ("violations", "victims", "incidents")
    counts = (
        F.when(has_events, F.col(name)).otherwise(0).alias(name)
        for name in count_columns
    )
    calendar = spans.withColumn("month_start", F.explode("span")).select(
        "borough", "month_start", *counts
    )

    window_12m = (
        Window.partitionBy("borough")
        .orderBy("month_start")
        .rowsBetween(-11, Window.currentRow)
    )
    return calendar.withColumns(
        {
            f"{name}_12m": F.sum(name).over(window_12m)
            for name in ("violations", "victims")
        }
    )
