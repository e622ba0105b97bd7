WITH
    renumbered AS @index_housing,
    cut AS (
        SELECT false AS is_new, f FROM @housing_fields(housing_indexed)
        UNION ALL
        SELECT true, f FROM @housing_fields(renumbered)
    ),
    shares AS (
        SELECT
            field_position,
            @label(f[field_position + 1]) AS value,
            count(*) FILTER (NOT is_new) AS old_lines,
            count(*) FILTER (is_new) AS new_lines
        FROM (SELECT *, unnest(generate_series(1, 41)) AS field_position FROM cut)
        GROUP BY ALL
    ),
    every_position AS (
        SELECT
            *,
            coalesce(old_lines, 0) / (SELECT nullif(count(*), 0) FROM cut WHERE NOT is_new) AS old_share,
            coalesce(new_lines, 0) / (SELECT nullif(count(*), 0) FROM cut WHERE is_new) AS new_share
        FROM generate_series(1, 41) AS positions(field_position) LEFT JOIN shares USING (field_position)
    )
SELECT
    CAST(field_position AS INTEGER) AS field_position,
    sum(old_share * CAST(value IS NULL AS INTEGER)) AS old_missing_share,
    sum(new_share * CAST(value IS NULL AS INTEGER)) AS new_missing_share,
    sum(abs(old_share - new_share)) / 2 AS drift,
    count(value) FILTER (old_lines = 0) AS new_labels
FROM every_position
GROUP BY field_position
