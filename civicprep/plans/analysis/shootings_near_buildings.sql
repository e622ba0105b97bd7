-- A hundredth of a degree of latitude is over a kilometre, so that test only saves time.
WITH buildings AS MATERIALIZED @building_places, shot AS MATERIALIZED @each_victim
SELECT
    building_id,
    buildings.place.latitude,
    buildings.place.longitude,
    count(incident_key) AS victims,
    count(*) FILTER (murder_code = 1) AS deaths,
    max(occur_date) AS last_date
FROM buildings LEFT JOIN shot
    ON shot.place.latitude BETWEEN buildings.place.latitude - 0.01 AND buildings.place.latitude + 0.01
    AND @distance_m(buildings.place, shot.place) <= 250
GROUP BY ALL
