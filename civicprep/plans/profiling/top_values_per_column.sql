SELECT
    table_name,
    column_name,
    CAST(row_number() OVER (same_column ORDER BY value_count DESC, value) AS INTEGER) AS value_rank,
    value,
    value_count,
    value_count / sum(value_count) OVER same_column AS share
FROM (
    SELECT table_name, column_name, @label(cell.value) AS value, count(*) AS value_count
    FROM @text_cells AS cell
    GROUP BY ALL
)
WHERE value IS NOT NULL
WINDOW same_column AS (PARTITION BY table_name, column_name)
QUALIFY value_rank <= 10
