WITH
    delivered AS (SELECT * EXCLUDE (line_pos) FROM @raw_housing_values),
    offered AS (SELECT * FROM @clean_housing UNION ALL BY NAME SELECT * FROM @published_housing(delivered))
SELECT * EXCLUDE (file_name), first(file_name ORDER BY file_name NULLS FIRST) AS first_file
FROM offered
GROUP BY ALL
