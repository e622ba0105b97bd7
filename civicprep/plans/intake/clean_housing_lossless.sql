WITH
    records AS (SELECT @unwrapped_fields(record) AS fields FROM @rejoin_broken_records WHERE @is_well_formed(record)),
    flattened AS (
        SELECT '1,' || array_to_string(list_transform(fields, lambda text: lower(replace(text, ',', ''))), ',') AS line
        FROM records
        WHERE len(fields) = 41
    ),
    tidy AS (SELECT * EXCLUDE (line) FROM @housing_values(flattened)),
    lossless AS @published_housing(tidy),
    lossy AS @cleaned_raw_housing
SELECT *, true AS recovered FROM (FROM lossless EXCEPT FROM lossy)
UNION ALL
SELECT *, false FROM (FROM lossless INTERSECT FROM lossy)
