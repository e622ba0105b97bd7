-- The profile of one typed table. Values are compared as text, in which only the two zeros differ needlessly.
SELECT
    '$1' AS table_name,
    column_name,
    count(*) AS row_count,
    count(*) FILTER (@is_missing(value)) AS missing_count,
    count(DISTINCT if(column_type = 'DOUBLE' AND value = '-0.0', '0.0', value)) FILTER (NOT @is_missing(value))
        AS distinct_count,
    min(TRY_CAST(value AS DATE)) FILTER (column_type = 'TIMESTAMP') AS first_date,
    max(TRY_CAST(value AS DATE)) FILTER (column_type = 'TIMESTAMP') AS last_date
FROM (FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM $1) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
JOIN (DESCRIBE $1) USING (column_name)
GROUP BY column_name
