-- The cells whose risk is smoothed, with their victims.
SELECT
    @cell_of(place, 256).cell_row AS cell_row,
    @cell_of(place, 256).cell_col AS cell_col,
    count(incident_key) AS victims
FROM (SELECT place FROM @each_violation UNION ALL BY NAME SELECT place, incident_key FROM @each_victim)
WHERE place IS NOT NULL
GROUP BY ALL
