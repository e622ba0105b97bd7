WITH
    written AS (
        SELECT *, regexp_extract(@label(lon_lat), '^point \(([-.0-9]+) ([-.0-9]+)\)$', ['x', 'y']) AS pair
        FROM shootings
    ),
    places AS (
        SELECT
            incident_key,
            @to_place(latitude, longitude) AS own,
            @to_place(pair.y, pair.x) AS point,
            @to_place(longitude, latitude) AS swapped
        FROM written
    )
SELECT
    incident_key,
    CASE
        WHEN own IS NOT NULL THEN 'columns'
        WHEN point IS NOT NULL THEN 'point'
        WHEN swapped IS NOT NULL THEN 'swapped'
        ELSE 'none'
    END AS source,
    unnest(coalesce(own, point, swapped)),
    coalesce(@distance_m(own, point) > 50, false) AS disagrees
FROM places
