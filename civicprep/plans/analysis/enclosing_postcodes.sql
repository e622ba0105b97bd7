-- The postcode area around each latitude and longitude of a table, by testing every edge.
WITH
    rings AS (
        SELECT
            postcode,
            list_transform(string_split(boundary[11:-3], ', '), lambda xy: TRY_CAST(string_split(xy, ' ') AS DOUBLE[]))
                AS ring
        FROM postcode_areas
        WHERE regexp_full_match(
            regexp_replace(boundary, '-?[0-9]+(\.[0-9]+)?', '0', 'g'), 'POLYGON \(\(0 0(, 0 0)*\)\)'
        )
    ),
    edges AS (SELECT postcode, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings WHERE ring[1] = ring[-1]),
    inside AS (
        SELECT latitude, longitude, postcode
        FROM (SELECT DISTINCT latitude, longitude FROM $1)
        JOIN edges ON least(a[2], b[2]) <= latitude AND latitude < greatest(a[2], b[2])
        WHERE longitude < a[1] + (latitude - a[2]) * (b[1] - a[1]) / (b[2] - a[2])
        GROUP BY ALL
        HAVING count(*) % 2 = 1
    )
SELECT latitude, longitude, min(postcode) AS postcode FROM inside GROUP BY latitude, longitude
