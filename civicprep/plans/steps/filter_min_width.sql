SELECT line_pos, f[1] AS "INDEX", CAST(len(f) AS INTEGER) AS width
FROM @housing_fields(housing_indexed)
WHERE len(f) >= 42
