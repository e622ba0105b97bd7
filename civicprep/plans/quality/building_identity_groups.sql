WITH RECURSIVE
    once AS (SELECT DISTINCT * FROM violations WHERE building_id IS NOT NULL),
    marks AS MATERIALIZED (
        SELECT DISTINCT
            building_id, @label(borough) AS district, @label(street_name) AS street, @label(house_number) AS house,
            @label(structure_number) AS structure
        FROM once
    ),
    links AS MATERIALIZED (
        SELECT a.building_id, b.building_id AS other_id FROM marks AS a JOIN marks AS b USING (district, street, house)
        UNION
        SELECT a.building_id, b.building_id FROM marks AS a JOIN marks AS b USING (structure)
    ),
    reach AS (
        SELECT building_id, building_id AS other_id FROM marks
        UNION
        SELECT reach.building_id, links.other_id FROM reach JOIN links ON links.building_id = reach.other_id
    )
SELECT
    building_id,
    group_id,
    count(*) OVER (PARTITION BY group_id) AS group_size,
    CAST(sum(violations) OVER (PARTITION BY group_id) AS BIGINT) AS group_violations
FROM (SELECT building_id, min(other_id) AS group_id FROM reach GROUP BY building_id)
JOIN (SELECT building_id, count(*) AS violations FROM once GROUP BY building_id) USING (building_id)
