WITH
    facts AS @each_violation,
    streets AS (
        SELECT street_name, postcode, {'latitude': avg(place.latitude), 'longitude': avg(place.longitude)} AS place
        FROM facts
        WHERE place IS NOT NULL
        GROUP BY street_name, postcode
    )
SELECT
    violation_id,
    CASE
        WHEN facts.place IS NOT NULL THEN 'own'
        WHEN buildings.place IS NOT NULL THEN 'building'
        WHEN streets.place IS NOT NULL THEN 'street'
        ELSE 'none'
    END AS source,
    unnest(coalesce(facts.place, buildings.place, streets.place))
FROM facts LEFT JOIN @building_places AS buildings USING (building_id) LEFT JOIN streets USING (street_name, postcode)
