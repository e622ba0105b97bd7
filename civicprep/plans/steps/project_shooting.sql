SELECT
    line_pos, f[3] AS OCCUR_DATE, f[5] AS BORO, f[11] AS STATISTICAL_MURDER_FLAG, f[18] AS X_COORD_CD,
    f[19] AS Y_COORD_CD, f[20] AS Latitude, f[21] AS Longitude, f[22] AS Lon_Lat
FROM @shooting_fields(shooting_indexed)
WHERE len(f) >= 22
