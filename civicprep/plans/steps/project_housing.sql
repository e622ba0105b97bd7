SELECT
    line_pos, f[6] AS Borough, f[10] AS StreetName, f[12] AS Postcode, f[17] AS Class, f[18] AS InspectionDate,
    f[30] AS CurrentStatus, f[33] AS ViolationStatus, f[34] AS RentImpairing, f[35] AS Latitude, f[36] AS Longitude
FROM @housing_fields(housing_indexed)
WHERE len(f) >= 42
