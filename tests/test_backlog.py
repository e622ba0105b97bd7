"""Tests for the monthly backlog, using synthetic violations with manually verifiable results."""

from datetime import date

from civicprep.plans.analysis.backlog import monthly_backlog
from tests.building import table
from tests.comparing import assert_rows_equal


def run_monthly_backlog(spark, violations, as_of):
    columns = ("inspection_date", "violation_status", "current_status_date")
    rows = [
        {"violation_id": violation_id, **dict(zip(columns, values))}
        for violation_id, values in enumerate(violations)
    ]
    return monthly_backlog(table(spark, "violations", rows + rows[:2]), as_of)


def test_violation_is_pending_through_day_before_close_date(spark):
    included = [
        ("10/05/2023", "Close", "10/31/2023"),
        ("12/01/2023", "Open", "12/02/2023"),
        ("12/21/2023", "Close", "02/01/2024"),
        ("01/31/2024", "Close", "06/01/2024"),
        ("02/10/2024", "Close", "02/10/2024"),
    ]
    excluded = [
        ("03/01/2024", "Open", None),
        ("n/a", "Open", None),
        ("01/10/2020", "Close", None),
        ("01/10/2020", "Close", "01/09/2020"),
        ("01/10/2020", "Pending", "01/11/2020"),
    ]
    expected = [
        (date(2023, 10, 31), 1, 1, 0, None),
        (date(2023, 11, 30), 0, 0, 0, None),
        (date(2023, 12, 31), 2, 0, 2, 10),
        (date(2024, 1, 31), 1, 0, 3, 41),
        (date(2024, 2, 29), 1, 2, 2, 29),
    ]
    assert_rows_equal(
        run_monthly_backlog(spark, included + excluded, date(2024, 2, 29)),
        [(None, 0, *row) for row in expected],
    )


def test_months_are_contiguous_from_very_old_inspection_date(spark):
    violations = [
        ("1/1/1600", "Open", None),
        ("03/30/2025", "Close", "12/31/9999"),
        ("03/01/2025", "Open", None),
    ]
    months = (
        run_monthly_backlog(spark, violations, date(2025, 3, 31))
        .orderBy("month_end")
        .collect()
    )
    assert len(months) == 425 * 12 + 3
    assert all(
        row.median_age_days == (row.month_end - date(1600, 1, 1)).days
        for row in months[:-1]
    )
    assert months[-1][2:] == (date(2025, 3, 31), 2, 0, 3, 30)
