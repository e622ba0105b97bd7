WITH
    written AS (
        SELECT 'housing' AS dataset, split_part(line, ',', 1) AS text FROM housing_indexed
        UNION ALL
        SELECT 'shooting', split_part(line, ',', 1) FROM shooting_indexed
    ),
    counted AS (
        SELECT dataset, if(@audited_row_index(text) > 0, @audited_row_index(text), NULL) AS number, count(*) AS lines
        FROM written
        WHERE text <> 'INDEX'
        GROUP BY ALL
    ),
    steps AS (
        SELECT *, lag(number, 1, 0) OVER (PARTITION BY dataset ORDER BY number) AS previous
        FROM counted
        WHERE number IS NOT NULL
    )
SELECT dataset, 'unreadable' AS fault, number AS first_number, number AS last_number, lines AS line_count
FROM counted
WHERE number IS NULL
UNION ALL SELECT dataset, 'gap', previous + 1, number - 1, number - previous - 1 FROM steps WHERE number > previous + 1
UNION ALL SELECT dataset, 'repeated', number, number, lines FROM steps WHERE lines > 1
