-- The eight tidied values of each usable numbered shooting line, with the line's other columns.
SELECT * FROM (
    SELECT
        * EXCLUDE (f),
        @tidied(f[3]) AS OCCUR_DATE,
        @tidied(f[5]) AS BORO,
        @murder_code(f[11]) AS STATISTICAL_MURDER_FLAG,
        @tidied(f[18]) AS X_COORD_CD,
        @tidied(f[19]) AS Y_COORD_CD,
        @tidied(f[20]) AS Latitude,
        @tidied(f[21]) AS Longitude,
        @tidied(f[22]) AS Lon_Lat
    FROM @shooting_fields($1)
    WHERE len(f) >= 22
)
WHERE @is_usable(Longitude) AND @is_usable(Lon_Lat)
