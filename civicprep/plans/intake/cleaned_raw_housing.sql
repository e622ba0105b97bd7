-- The distinct cleaned rows of the raw housing lines.
WITH usable AS (SELECT * EXCLUDE (line_pos, file_name) FROM @raw_housing_values)
SELECT DISTINCT * FROM @published_housing(usable)
