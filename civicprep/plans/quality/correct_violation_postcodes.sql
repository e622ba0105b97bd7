WITH stated AS @typed_violations
SELECT
    violation_id,
    stated.postcode AS stated_postcode,
    stated.borough AS stated_borough,
    coalesce(around.postcode, stated.postcode) AS postcode,
    coalesce(@label(area.borough), stated.borough) AS borough,
    CASE
        WHEN around.postcode IS NULL THEN 'unchecked'
        WHEN stated.postcode IS NULL THEN 'filled'
        WHEN stated.postcode = around.postcode THEN 'confirmed'
        ELSE 'corrected'
    END AS verdict
FROM stated
LEFT JOIN @enclosing_postcodes(stated) AS around USING (latitude, longitude)
LEFT JOIN postcode_areas AS area ON area.postcode = around.postcode
