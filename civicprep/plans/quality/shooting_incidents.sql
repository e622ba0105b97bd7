WITH
    victims AS @each_victim,
    boroughs AS (
        SELECT incident_key, borough FROM victims WHERE borough IS NOT NULL GROUP BY incident_key, borough
        QUALIFY row_number() OVER (PARTITION BY incident_key ORDER BY count(*) DESC, borough) = 1
    ),
    places AS (
        SELECT incident_key, place FROM victims WHERE place IS NOT NULL GROUP BY incident_key, place
        QUALIFY row_number() OVER (PARTITION BY incident_key ORDER BY count(*) DESC, place) = 1
    ),
    totals AS (
        SELECT
            incident_key,
            count(*) AS victims,
            count(*) FILTER (murder_code = 1) AS deaths,
            count(*) FILTER (murder_code = 2) AS unknown_outcomes,
            min(occur_date) AS occur_date,
            greatest(count(DISTINCT occur_date), count(DISTINCT borough), count(DISTINCT place)) > 1 AS conflicting
        FROM victims
        GROUP BY incident_key
    )
SELECT
    incident_key, victims, deaths, unknown_outcomes, occur_date, borough, place.latitude, place.longitude, conflicting
FROM totals LEFT JOIN boroughs USING (incident_key) LEFT JOIN places USING (incident_key)
