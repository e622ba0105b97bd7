SELECT
    line_pos,
    f[1] AS "INDEX", f[2] AS ViolationID, f[3] AS BuildingID, f[4] AS RegistrationID, f[5] AS BoroID,
    f[6] AS Borough, f[7] AS HouseNumber, f[8] AS LowHouseNumber, f[9] AS HighHouseNumber, f[10] AS StreetName,
    f[11] AS StreetCode, f[12] AS Postcode, f[13] AS Apartment, f[14] AS Story, f[15] AS Block, f[16] AS Lot,
    f[17] AS Class, f[18] AS InspectionDate, f[19] AS ApprovedDate, f[20] AS OriginalCertifyByDate,
    f[21] AS OriginalCorrectByDate, f[22] AS NewCertifyByDate, f[23] AS NewCorrectByDate, f[24] AS CertifiedDate,
    f[25] AS OrderNumber, f[26] AS NoticeID, f[27] AS Description, f[28] AS NoticeIssuedDate,
    f[29] AS CurrentStatusID, f[30] AS CurrentStatus, f[31] AS CurrentStatusDate, f[32] AS NoticeType,
    f[33] AS ViolationStatus, f[34] AS RentImpairing, f[35] AS Latitude, f[36] AS Longitude,
    f[37] AS CommunityBoard, f[38] AS CouncilDistrict, f[39] AS CensusTract, f[40] AS StructureNumber,
    f[41] AS TaxLot, f[42] AS Neighborhood,
    CAST(len(f) AS INTEGER) AS width
FROM (SELECT line_pos, @plain_cut(line) AS f FROM housing_indexed)
