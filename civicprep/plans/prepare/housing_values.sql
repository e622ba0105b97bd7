-- The ten tidied values of each usable numbered housing line, with the line's other columns.
SELECT * FROM (
    SELECT
        * EXCLUDE (f),
        @tidied(f[6]) AS Borough,
        @tidied(f[10]) AS StreetName,
        @tidied(f[12]) AS Postcode,
        @class_code(f[17]) AS Class,
        @tidied(f[18]) AS InspectionDate,
        @severity(f[30]) AS CurrentStatus,
        @flag_code(f[33]) AS ViolationStatus,
        @flag_code(f[34]) AS RentImpairing,
        @tidied(f[35]) AS Latitude,
        @tidied(f[36]) AS Longitude
    FROM @housing_fields($1)
    WHERE len(f) >= 42
)
WHERE @is_usable(Latitude) AND @is_usable(Longitude)
