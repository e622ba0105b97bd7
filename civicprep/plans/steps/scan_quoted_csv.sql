SELECT
    line_pos,
    f[1] AS "INDEX", f[2] AS INCIDENT_KEY, f[3] AS OCCUR_DATE, f[4] AS OCCUR_TIME, f[5] AS BORO, f[6] AS PLACE_SIDE,
    f[7] AS PRECINCT, f[8] AS JURISDICTION_CODE, f[9] AS PLACE_CLASS, f[10] AS PLACE_DESC,
    f[11] AS STATISTICAL_MURDER_FLAG, f[12] AS PERP_AGE_GROUP, f[13] AS PERP_SEX, f[14] AS PERP_RACE,
    f[15] AS VIC_AGE_GROUP, f[16] AS VIC_SEX, f[17] AS VIC_RACE, f[18] AS X_COORD_CD, f[19] AS Y_COORD_CD,
    f[20] AS Latitude, f[21] AS Longitude, f[22] AS Lon_Lat,
    CAST(len(f) AS INTEGER) AS width
FROM (SELECT line_pos, @quoted_cut(line) AS f FROM shooting_indexed)
