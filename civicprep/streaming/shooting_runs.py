"""Sessionize shootings into runs: sequences of shootings close together in time in the same grid cell.

An arbitrarily late report can merge two runs, so no run is ever final. Runs therefore store only additive totals:
victims, deaths and ``sightings``, the number of occurrences (distinct incident and day pairs). The few incidents
reported on multiple days are stored separately, and their extra occurrences are subtracted on read to count incidents.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civicprep.functions.dates import date_literal, to_date
from civicprep.functions.geo import to_grid_cell
from civicprep.operators.grid import CELL
from civicprep.operators.joins import join_lookup
from civicprep.plans.records import is_fatal, get_victims_with_coordinates
from civicprep.sources.folders import materialize
from civicprep.sources.stored import BATCH_COLUMN, BatchTable, SortedBatchTable
from civicprep.streaming.inbox import (
    MAX_BATCH_BYTES,
    foreach_batch_with_cleanup,
    read_inbox,
    start,
)

MAX_DAYS_BETWEEN_SHOOTINGS = 7

_CELL_SCHEMA = "cell_row int, cell_col int"
_OCCURRENCE_KEY = ("incident_key", *CELL, "day")
_OCCURRENCE_SCHEMA = f"incident_key bigint, {_CELL_SCHEMA}, day date"
_CASUALTY_SCHEMA = "victims bigint, deaths bigint"
_TOTAL_COLUMNS = ("sightings", "victims", "deaths")


def aggregate_casualties(shootings: DataFrame) -> DataFrame:
    """Count victims and deaths per incident, cell and day."""
    victims = get_victims_with_coordinates(
        shootings, "incident_key", day=to_date("occur_date"), died=is_fatal()
    )
    victims_with_cell = (
        victims.where(F.isnotnull("day"))
        .withColumn("cell", to_grid_cell("place"))
        .select("cell.*", "*")
    )
    return victims_with_cell.groupBy(*_OCCURRENCE_KEY).agg(
        F.count("*").alias("victims"), F.count_if("died").alias("deaths")
    )


def _compare_with_prior_occurrences(
    casualties: DataFrame, prior_occurrences: DataFrame
) -> DataFrame:
    """Union a batch's casualty counts with prior occurrences (null ``victims``), counting new ones in ``sightings``.

    ``recurs`` flags incidents that span multiple days in a cell. Window size is bounded by the number of dates.
    """
    occurrences = casualties.unionByName(
        prior_occurrences.select(*_OCCURRENCE_KEY).distinct(), allowMissingColumns=True
    )
    ordered_window = Window.partitionBy("incident_key", *CELL).orderBy(
        "day", F.asc_nulls_first("victims")
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_first_occurrence = ~F.lag("day").over(ordered_window).eqNullSafe(
        F.col("day")
    ) & F.isnotnull("incident_key")
    is_recurring = F.min("day").over(full_window) < F.max("day").over(full_window)
    return occurrences.withColumns(
        {"sightings": is_first_occurrence.cast("bigint"), "recurs": is_recurring}
    )


def _sum_expressions() -> list[Column]:
    return [F.sum(name).alias(name) for name in _TOTAL_COLUMNS]


def _max_prior_end_date(*tiebreakers: Column) -> Column:
    """Return the latest end date of a cell's preceding intervals. The date and batch counts bound the window size."""
    preceding_window = (
        Window.partitionBy(*CELL)
        .orderBy("first_date", *tiebreakers)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.max("last_date").over(preceding_window)


def _drop_superseded_runs(stored_runs: DataFrame) -> DataFrame:
    """Drop superseded runs. Runs only grow, so a superseded run is always contained in its replacement."""
    is_superseded = (
        _max_prior_end_date(F.desc(BATCH_COLUMN)) >= F.col("first_date")
    ).eqNullSafe(True)
    return (
        stored_runs.withColumn("replaced", is_superseded)
        .where(~F.col("replaced"))
        .drop("replaced", BATCH_COLUMN)
    )


def _merge_into_runs(stored_runs: DataFrame, deltas: DataFrame) -> DataFrame:
    """Merge totals per cell and day into the stored runs within the maximum gap, and return new or updated runs."""
    max_gap_days = MAX_DAYS_BETWEEN_SHOOTINGS
    first_date = F.col("first_date")
    last_date = F.col("last_date")
    min_day, max_day = map(date_literal, deltas.agg(F.min("day"), F.max("day")).first())
    candidate_runs = stored_runs.where(
        (last_date >= F.date_sub(min_day, max_gap_days))
        & (first_date <= F.date_add(max_day, max_gap_days))
    )
    existing_runs = _drop_superseded_runs(
        join_lookup(candidate_runs, deltas.select(*CELL).distinct(), CELL, "left_semi")
    )
    new_intervals = deltas.groupBy(
        *CELL, F.col("day").alias("first_date"), F.col("day").alias("last_date")
    ).agg(*_sum_expressions())
    intervals = existing_runs.withColumn("is_new", F.lit(False)).unionByName(
        new_intervals.withColumn("is_new", F.lit(True))
    )

    continues_run = (
        F.datediff(first_date, _max_prior_end_date(F.col("is_new"))) <= max_gap_days
    ).eqNullSafe(True)
    run_id = F.count_if(~F.col("continues")).over(
        Window.partitionBy(*CELL).orderBy(first_date, "is_new")
    )
    runs = (
        intervals.withColumn("continues", continues_run)
        .withColumn("run", run_id)
        .groupBy(*CELL, "run")
    )
    date_bounds = F.min(first_date).alias("first_date"), F.max(last_date).alias(
        "last_date"
    )
    return (
        runs.agg(*date_bounds, *_sum_expressions(), F.bool_or("is_new").alias("grew"))
        .where("grew")
        .drop("run", "grew")
    )


def start_shooting_runs(
    spark: SparkSession,
    inbox: str,
    output: str,
    follow: bool = False,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> StreamingQuery:
    """Maintain the runs of shootings in ``<output>/runs`` as reports arrive.

    Each batch reads the prior casualty counts for its own incidents and rewrites only the affected runs.
    """
    casualties_table = SortedBatchTable(
        spark,
        f"{output}/tallies",
        f"{_OCCURRENCE_SCHEMA}, {_CASUALTY_SCHEMA}",
        order=_OCCURRENCE_KEY,
    )
    runs_table, recurring_table = _get_state_tables(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        casualties_table.publish(aggregate_casualties(batch_df), batch_id)
        batch_casualties = casualties_table.read_one(batch_id)
        prior_occurrences = casualties_table.read_matching(
            batch_casualties.select("incident_key", *CELL).dropna(), before=batch_id
        )
        occurrences = materialize(
            _compare_with_prior_occurrences(batch_casualties, prior_occurrences)
        )
        recurring_table.publish(
            occurrences.where("recurs").select(*_OCCURRENCE_KEY).dropna(), batch_id
        )
        runs_table.publish(
            _merge_into_runs(
                runs_table.read(), occurrences.where(F.isnotnull("victims"))
            ),
            batch_id,
        )

    return start(
        foreach_batch_with_cleanup(
            read_inbox(spark, inbox, "shootings", max_batch_bytes), process_batch
        ),
        output,
        follow,
    )


def _get_state_tables(
    spark: SparkSession, output: str
) -> tuple[BatchTable, BatchTable]:
    runs_table = BatchTable(
        spark,
        f"{output}/runs",
        f"{_CELL_SCHEMA}, first_date date, last_date date, sightings bigint, {_CASUALTY_SCHEMA}",
    )
    return runs_table, BatchTable(spark, f"{output}/recurring", _OCCURRENCE_SCHEMA)


def read_shooting_runs(spark: SparkSession, output: str) -> DataFrame:
    """Read the runs with multiple incidents as of the last batch processed by :func:`start_shooting_runs`."""
    runs_table, recurring_table = _get_state_tables(spark, output)
    is_committed = F.col(BATCH_COLUMN) <= max(runs_table.numbers(), default=-1)
    runs = materialize(_drop_superseded_runs(runs_table.read().where(is_committed)))
    run_starts = runs.groupBy(*CELL).agg(F.collect_list("first_date").alias("starts"))
    recurring_with_starts = join_lookup(
        recurring_table.read().where(is_committed).drop(BATCH_COLUMN).distinct(),
        run_starts,
        CELL,
        "inner",
    )
    first_date = F.array_max(
        F.filter("starts", lambda start_date: start_date <= F.col("day"))
    ).alias("first_date")
    extra_counts = recurring_with_starts.groupBy(*CELL, first_date).agg(
        (F.count("*") - F.count_distinct("incident_key")).alias("extra")
    )
    incident_count = (F.col("sightings") - F.coalesce("extra", F.lit(0))).alias(
        "incidents"
    )
    runs_with_extras = runs.join(extra_counts, [*CELL, "first_date"], "left")
    return runs_with_extras.select(
        *CELL, "first_date", "last_date", incident_count, "victims", "deaths"
    ).where("incidents > 1")
