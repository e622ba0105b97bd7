WITH usable AS (
    SELECT line_pos, min(line_pos) OVER (PARTITION BY @housing_sort_text) AS kept_pos FROM @raw_housing_values
)
SELECT
    line_pos,
    raw.file_name,
    CASE
        WHEN @first_field(raw.line) = 'ViolationID' THEN 'header'
        WHEN repaired.line IS NULL THEN 'bad_quotes'
        WHEN len(@plain_cut(repaired.line)) < 41 THEN 'short'
        WHEN kept_pos IS NULL THEN 'no_coordinates'
        WHEN kept_pos < line_pos THEN 'duplicate'
        ELSE 'kept'
    END AS fate,
    kept_pos
FROM housing_raw AS raw
LEFT JOIN @repaired_housing_lines AS repaired USING (line_pos)
LEFT JOIN usable USING (line_pos)
