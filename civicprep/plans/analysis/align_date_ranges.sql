WITH bounds AS (
    SELECT bound, @to_date(date) AS reached FROM (FROM @housing_date_range UNION ALL FROM @shooting_date_range)
)
SELECT * FROM (
    SELECT
        dataset, event_date, borough, place.latitude, place.longitude, severity, murder_code,
        (SELECT max(reached) FROM bounds WHERE bound = 'FirstDate' HAVING count(reached) = 2) AS window_start,
        (SELECT min(reached) FROM bounds WHERE bound = 'LastDate') AS window_end
    FROM @cleaned_events
)
WHERE event_date BETWEEN window_start AND window_end
