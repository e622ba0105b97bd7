-- A lenient month/day/year date, or null.
list_filter(
    [CAST(
        make_date(@written_date_part($1, 3), 1, 1)
        + to_months(@written_date_part($1, 1) - 1)
        + to_days(@written_date_part($1, 2) - 1) AS DATE
    )],
    lambda rolled: year(rolled) BETWEEN 1600 AND 9999
)[1]
