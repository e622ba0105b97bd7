-- The rows that get a fitted place.
SELECT
    incident_key,
    @to_number(x_text) AS x,
    @to_number(y_text) AS y,
    place.latitude,
    place.longitude,
    incident_key % 5 = 0 AS held_out
FROM (
    SELECT
        incident_key,
        replace(x_coord_cd, ',', '') AS x_text,
        replace(y_coord_cd, ',', '') AS y_text,
        @to_place(latitude, longitude) AS place
    FROM shootings
)
WHERE x IS NOT NULL AND y IS NOT NULL
