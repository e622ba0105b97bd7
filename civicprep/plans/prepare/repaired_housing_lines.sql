-- The repaired housing lines, with where they came from.
SELECT line_pos, file_name, lower(@flattened_line(raw.line)) AS line
FROM @housing_data_lines AS raw
WHERE @quote_segments(raw.line) IN (1, 3)
