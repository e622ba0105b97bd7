WITH
    numbered AS (SELECT line_pos, '1,' || line AS line FROM @shooting_data_lines),
    usable AS (
        SELECT line_pos, min(line_pos) OVER (PARTITION BY @shooting_sort_text) AS kept_pos
        FROM @shooting_values(numbered)
    )
SELECT
    line_pos,
    file_name,
    CASE
        WHEN numbered.line IS NULL THEN 'header'
        WHEN len(@quoted_cut(numbered.line)) < 22 THEN 'short'
        WHEN kept_pos IS NULL THEN 'no_coordinates'
        WHEN kept_pos < line_pos THEN 'duplicate'
        ELSE 'kept'
    END AS fate,
    kept_pos
FROM shooting_raw LEFT JOIN numbered USING (line_pos) LEFT JOIN usable USING (line_pos)
