SELECT 'nulls' AS report, column_name AS item, CAST(null_count AS VARCHAR) AS value FROM @shooting_null_counts
UNION ALL SELECT 'dates', bound, date FROM @shooting_date_range
UNION ALL SELECT 'missing_coords', 'MissingCoordinatesRow', CAST(row_index AS VARCHAR) FROM @shooting_missing_coords
