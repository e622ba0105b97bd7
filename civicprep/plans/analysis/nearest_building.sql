-- A hundredth of a degree of latitude is over a kilometre, so that test only saves time.
WITH
    buildings AS MATERIALIZED @building_places,
    scenes AS MATERIALIZED (SELECT place, count(*) AS victims FROM @each_victim WHERE place IS NOT NULL GROUP BY place)
SELECT
    scenes.place.latitude,
    scenes.place.longitude,
    victims,
    building_id,
    @distance_m(scenes.place, buildings.place) AS distance_m
FROM scenes LEFT JOIN buildings
    ON buildings.place.latitude BETWEEN scenes.place.latitude - 0.01 AND scenes.place.latitude + 0.01
    AND @distance_m(scenes.place, buildings.place) <= 500
QUALIFY row_number() OVER (PARTITION BY scenes.place ORDER BY distance_m, building_id) = 1
