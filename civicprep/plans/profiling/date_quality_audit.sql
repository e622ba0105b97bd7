SELECT
    column_name,
    CASE
        WHEN @is_missing(value) THEN 'missing'
        WHEN parsed IS NULL THEN 'unparsable'
        WHEN [month(parsed), day(parsed), year(parsed)]
            <> [@written_date_part(value, 1), @written_date_part(value, 2), @written_date_part(value, 3)] THEN 'rolled'
        WHEN value = strftime(parsed, '%m/%d/%Y') THEN 'strict'
        ELSE 'lenient'
    END AS kind,
    count(*) AS value_count,
    min(parsed) AS first_date,
    max(parsed) AS last_date
FROM (SELECT *, @to_date(value) AS parsed FROM @text_cells WHERE ends_with(column_name, '_date'))
GROUP BY 1, 2
