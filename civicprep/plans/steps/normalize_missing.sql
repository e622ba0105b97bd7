SELECT * REPLACE (
    if(@is_missing(Borough), '(null)', Borough) AS Borough,
    if(@is_missing(StreetName), '(null)', StreetName) AS StreetName,
    if(@is_missing(Postcode), '(null)', Postcode) AS Postcode,
    if(@is_missing(Class), '(null)', Class) AS Class,
    if(@is_missing(InspectionDate), '(null)', InspectionDate) AS InspectionDate,
    if(@is_missing(CurrentStatus), '(null)', CurrentStatus) AS CurrentStatus,
    if(@is_missing(ViolationStatus), '(null)', ViolationStatus) AS ViolationStatus,
    if(@is_missing(RentImpairing), '(null)', RentImpairing) AS RentImpairing,
    if(@is_missing(Latitude), '(null)', Latitude) AS Latitude,
    if(@is_missing(Longitude), '(null)', Longitude) AS Longitude
)
FROM @project_housing
