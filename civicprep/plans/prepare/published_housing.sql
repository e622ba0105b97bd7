-- Tidied housing values in their published form.
SELECT
    * REPLACE (
        @published(Borough) AS Borough,
        @published(StreetName) AS StreetName,
        @published(Postcode) AS Postcode,
        @published(InspectionDate) AS InspectionDate,
        @published(Latitude) AS Latitude,
        @published(Longitude) AS Longitude
    ),
    'POINT (' || lower(Latitude) || ' ' || lower(Longitude) || ')' AS POINT
FROM $1
