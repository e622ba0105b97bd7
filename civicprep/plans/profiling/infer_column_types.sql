WITH
    typed AS (
        SELECT
            table_name,
            column_name,
            CASE
                WHEN text IS NULL THEN NULL
                WHEN text IN ('true', 'false', 'y', 'n') THEN 'boolean'
                WHEN regexp_full_match(text, '-?(0|[1-9][0-9]*)') THEN 'integer'
                WHEN contains(text, '.') AND @to_number(text) IS NOT NULL THEN 'decimal'
                WHEN @to_date(text) IS NOT NULL THEN 'date'
                ELSE 'text'
            END AS kind
        FROM (SELECT *, @label(value) AS text FROM @text_cells)
    )
SELECT
    table_name,
    column_name,
    count(*) FILTER (kind = 'boolean') AS boolean_count,
    count(*) FILTER (kind = 'integer') AS integer_count,
    count(*) FILTER (kind = 'decimal') AS decimal_count,
    count(*) FILTER (kind = 'date') AS date_count,
    count(*) FILTER (kind = 'text') AS text_count,
    CASE
        WHEN count(kind) = 0 THEN 'empty'
        WHEN boolean_count >= 0.95 * count(kind) THEN 'boolean'
        WHEN integer_count >= 0.95 * count(kind) THEN 'integer'
        WHEN integer_count + decimal_count >= 0.95 * count(kind) THEN 'decimal'
        WHEN date_count >= 0.95 * count(kind) THEN 'date'
        ELSE 'text'
    END AS inferred_type
FROM typed
GROUP BY table_name, column_name
