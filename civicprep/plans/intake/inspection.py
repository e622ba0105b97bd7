"""Data quality checks to run on a delivery before it is processed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicprep.frames import create_small_dataframe
from civicprep.functions.fields import has_unbalanced_quotes
from civicprep.functions.text import label, to_id
from civicprep.operators.joins import join_lookup
from civicprep.operators.keyed import weighted_mode
from civicprep.operators.line_profile import pad_fields
from civicprep.operators.ordered_groups import OrderedGroups
from civicprep.operators.projection import select_with_pushdown_barrier
from civicprep.operators.ragged import INDEX, Layout, with_placeholder_index
from civicprep.plans.exports import NUMBERED_HOUSING, RAW_HOUSING, RAW_SHOOTING
from civicprep.plans.prepare.staging import repair_housing
from civicprep.sources.folders import materialize


def _classify_delivery_lines(
    dataset: str, delivery: DataFrame, layout: Layout
) -> DataFrame:
    lines = select_with_pushdown_barrier(
        delivery, "file_name", "line_pos", "line", width=F.size(layout.cut("line"))
    )
    kind = (
        F.when(layout.is_header(), "header")
        .when(has_unbalanced_quotes("line"), "odd_quote")
        .when(F.col("width") < layout.width, "short")
        .when(F.col("width") > layout.width, "wide")
        .otherwise("good")
    )
    header = F.when(layout.is_header(), F.col("line"))
    return lines.select(
        F.lit(dataset).alias("dataset"),
        "file_name",
        "line_pos",
        kind.alias("kind"),
        header.alias("header"),
    )


def check_files(housing: DataFrame, shooting: DataFrame) -> DataFrame:
    """Validate each delivered file's headers and count its lines by quote balance and field count."""
    lines = _classify_delivery_lines("housing", housing, RAW_HOUSING).union(
        _classify_delivery_lines("shooting", shooting, RAW_SHOOTING)
    )
    line_counts = lines.groupBy("dataset", "file_name", "kind", "header")
    line_counts = materialize(
        line_counts.agg(
            F.count("*").alias("lines"), F.min("line_pos").alias("first_pos")
        )
    )
    header_counts = line_counts.groupBy("dataset", "header").agg(
        F.sum("lines").alias("lines")
    )
    most_common_headers = header_counts.groupBy("dataset").agg(
        weighted_mode("header", "lines").alias("usual_header")
    )

    def count_lines(kind: str) -> Column:
        return F.sum(F.when(F.col("kind") == kind, F.col("lines")).otherwise(0)).alias(
            f"{kind}_count"
        )

    by_file = join_lookup(line_counts, most_common_headers, ["dataset"]).groupBy(
        "dataset", "file_name"
    )
    return by_file.agg(
        F.sum("lines").alias("line_count"),
        count_lines("header"),
        F.min_by(F.col("kind") == "header", "first_pos").alias("starts_with_header"),
        (F.count_if(F.col("header") != F.col("usual_header")) > 0).alias(
            "header_differs"
        ),
        *map(count_lines, ("odd_quote", "short", "good", "wide")),
    )


def compute_housing_drift(staged: DataFrame, raw: DataFrame) -> DataFrame:
    """Compute per-field data drift between the staged housing lines and a raw delivery.

    ``drift`` is the total variation distance between the two label distributions: 0 if they are
    identical, and 1 if they have no label in common.
    """
    layout = NUMBERED_HOUSING
    incoming = with_placeholder_index(repair_housing(raw))
    lines = staged.select("line", F.lit(False).alias("is_new")).union(
        incoming.select("line", F.lit(True))
    )
    parsed = select_with_pushdown_barrier(
        lines, "is_new", fields=layout.cut("line")
    ).where(F.get("fields", 0) != layout.columns[0])
    fields = parsed.select(
        "is_new",
        F.posexplode(pad_fields(F.col("fields"), layout.width)).alias(
            "field_position", "value"
        ),
    )
    labels = fields.where(F.col("field_position").between(1, layout.width - 1))
    labels = labels.groupBy("field_position", label("value").alias("value")).agg(
        F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
    )
    # Only each label's (old, new) counts are needed below. Many labels share a pair, so grouping shrinks the data.
    counts = materialize(
        labels.groupBy(
            "field_position", F.isnull("value").alias("missing"), "old", "new"
        ).count()
    )

    old_count, new_count, is_missing, num_labels = map(
        F.col, ("old", "new", "missing", "count")
    )
    totals = counts.where(F.col("field_position") == 1).agg(
        F.sum(old_count * num_labels), F.sum(new_count * num_labels)
    )
    old_total, new_total = (
        F.lit(total or None).cast("bigint") for total in totals.first()
    )

    def sum_increased_label_shares(line_count: Column, total_lines: Column) -> Column:
        """Sum one dataset's shares of the labels whose relative frequency increased.

        Increases and decreases cancel out, so the increases alone give the total variation distance.
        """
        has_increased = new_count / new_total > old_count / old_total
        return (
            F.sum(F.when(has_increased, line_count * num_labels).otherwise(0))
            / total_lines
        )

    placeholder_rows = [
        (position, True, 0, 0, 0) for position in range(1, layout.width)
    ]
    padded_counts = counts.union(
        create_small_dataframe(
            staged.sparkSession, placeholder_rows, counts.schema.toDDL()
        )
    )
    return padded_counts.groupBy("field_position").agg(
        (F.sum(F.when(is_missing, old_count)) / old_total).alias("old_missing_share"),
        (F.sum(F.when(is_missing, new_count)) / new_total).alias("new_missing_share"),
        (
            sum_increased_label_shares(new_count, new_total)
            - sum_increased_label_shares(old_count, old_total)
        ).alias("drift"),
        F.sum(F.when(~is_missing & (old_count == 0), num_labels).otherwise(0)).alias(
            "new_labels"
        ),
    )


def find_row_number_errors(housing: DataFrame, shooting: DataFrame) -> DataFrame:
    """Find gaps, duplicates and invalid values in the staged row numbers, which should be consecutive from 1.

    The coordinate audits identify rows by these numbers, and a gap means that lines were lost after
    numbering. A ``gap`` row gives the first and last missing number, a ``repeated`` row gives the line
    count for a duplicated number, and one ``unreadable`` row counts all lines without a positive number.
    """

    def parse_row_numbers(dataset: str, lines: DataFrame) -> DataFrame:
        raw_numbers = select_with_pushdown_barrier(
            lines, text=F.substring_index("line", ",", 1)
        ).where(F.col("text") != INDEX)
        number = to_id("text", signed=True)
        return raw_numbers.select(
            F.lit(dataset).alias("dataset"), F.when(number > 0, number).alias("number")
        )

    counts = (
        parse_row_numbers("housing", housing)
        .union(parse_row_numbers("shooting", shooting))
        .groupBy("dataset", "number")
        .count()
    )
    lagged = (
        OrderedGroups.of(materialize(counts), ["dataset"], ["number"])
        .with_previous("before", "number")
        .rows
    )
    number = F.col("number")
    count = F.col("count")
    expected = F.coalesce("before.number", F.lit(0)) + 1

    def build_error(
        name: str, condition: Column, first: Column, last: Column, line_count: Column
    ) -> Column:
        details = (
            first.alias("first_number"),
            last.alias("last_number"),
            line_count.alias("line_count"),
        )
        return F.when(condition, F.struct(F.lit(name).alias("fault"), *details))

    errors = F.array(
        build_error("unreadable", number.isNull(), number, number, count),
        build_error("gap", number > expected, expected, number - 1, number - expected),
        build_error(
            "repeated", number.isNotNull() & (count > 1), number, number, count
        ),
    )
    return lagged.select("dataset", F.inline(errors)).where(F.isnotnull("fault"))
