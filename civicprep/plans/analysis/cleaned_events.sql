-- The cleaned rows of both data sets in one layout.
SELECT
    'housing' AS dataset,
    @to_date(InspectionDate) AS event_date,
    @label(cleaned.Borough) AS borough,
    @to_place(Latitude, Longitude) AS place,
    CurrentStatus AS severity,
    ViolationStatus AS open_code,
    NULL AS murder_code
FROM @clean_housing AS cleaned
UNION ALL
SELECT
    'shooting', @to_date(OCCUR_DATE), @label(BORO), @to_place(Latitude, Longitude), NULL, NULL, STATISTICAL_MURDER_FLAG
FROM @clean_shooting
