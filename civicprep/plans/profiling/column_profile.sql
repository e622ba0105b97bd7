SELECT
    table_name,
    column_name,
    count(*) AS row_count,
    count(*) - count(present) AS missing_count,
    count(DISTINCT present) AS distinct_count,
    min(present) AS min_value,
    max(present) AS max_value,
    CAST(min(length(present)) AS INTEGER) AS min_length,
    CAST(max(length(present)) AS INTEGER) AS max_length,
    avg(length(present)) AS mean_length
FROM (SELECT *, if(@is_missing(value), NULL, value) AS present FROM @text_cells)
GROUP BY table_name, column_name
