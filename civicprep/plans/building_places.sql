-- Each building's most frequent place.
SELECT building_id, place
FROM @each_violation
WHERE building_id IS NOT NULL AND place IS NOT NULL
GROUP BY building_id, place
QUALIFY row_number() OVER (PARTITION BY building_id ORDER BY count(*) DESC, place) = 1
