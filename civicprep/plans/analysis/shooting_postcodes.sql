WITH scenes AS (
    SELECT incident_key, place.latitude, place.longitude, count(*) AS victims FROM @each_victim
    WHERE place IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM scenes LEFT JOIN @enclosing_postcodes(scenes) USING (latitude, longitude)
