SELECT
    column_name,
    regexp_replace(regexp_replace(value, '[0-9]', '9', 'g'), '[A-Za-z]', 'A', 'g') AS shape,
    count(*) AS value_count,
    min(value) AS example
FROM @text_cells
WHERE table_name = 'violations'
    AND column_name IN ('house_number', 'postcode', 'apartment', 'inspection_date', 'latitude', 'longitude')
    AND NOT @is_missing(value)
GROUP BY ALL
