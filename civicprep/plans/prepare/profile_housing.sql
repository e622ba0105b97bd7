SELECT 'nulls' AS report, column_name AS item, CAST(null_count AS VARCHAR) AS value FROM @housing_null_counts
UNION ALL SELECT 'dates', bound, date FROM @housing_date_range
UNION ALL SELECT 'missing_coords', 'MissingCoordinatesRow', CAST(row_index AS VARCHAR) FROM @housing_missing_coords
UNION ALL SELECT 'unique_val', value, NULL FROM @housing_status_values
