-- The rows that get a forecast.
SELECT calendar.postcode, make_date(2024, nth, 1) AS month_start, count(violation_id) AS actual
FROM (SELECT postcode, unnest(generate_series(1, 12)) AS nth FROM postcode_areas) AS calendar
LEFT JOIN @each_violation AS typed
    ON typed.postcode = calendar.postcode AND year(inspection_date) = 2024 AND month(inspection_date) = nth
GROUP BY calendar.postcode, nth
