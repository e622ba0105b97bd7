-- The tidied housing values as one text.
concat_ws(
    ',', Borough, StreetName, Postcode, Class, InspectionDate, CurrentStatus, ViolationStatus, RentImpairing,
    Latitude, Longitude, ''
)
