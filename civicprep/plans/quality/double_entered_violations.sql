-- Follows the links themselves, pair by pair.
WITH RECURSIVE
    entries AS MATERIALIZED (
        SELECT DISTINCT
            violation_id, building_id, @label(description) AS wording, @label(apartment) AS unit,
            @to_date(inspection_date) AS inspected
        FROM violations
    ),
    links AS MATERIALIZED (
        SELECT a.violation_id, b.violation_id AS other_id, b.inspected
        FROM entries AS a JOIN entries AS b
            ON a.building_id = b.building_id AND a.wording = b.wording AND a.unit IS NOT DISTINCT FROM b.unit
        WHERE abs(a.inspected - b.inspected) <= 14
    ),
    reach AS (
        SELECT * FROM links
        UNION
        SELECT reach.violation_id, links.other_id, links.inspected
        FROM reach JOIN links ON links.violation_id = reach.other_id
    )
SELECT violation_id, first(other_id ORDER BY inspected, other_id) AS first_violation_id, count(*) AS group_size
FROM reach
GROUP BY violation_id
HAVING count(*) > 1
