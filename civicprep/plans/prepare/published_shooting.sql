-- Tidied shooting values in their published form.
SELECT * REPLACE (
    @published(OCCUR_DATE) AS OCCUR_DATE,
    @published(BORO) AS BORO,
    @published(X_COORD_CD) AS X_COORD_CD,
    @published(Y_COORD_CD) AS Y_COORD_CD,
    @published(Latitude) AS Latitude,
    @published(Longitude) AS Longitude,
    @published(Lon_Lat) AS Lon_Lat
)
FROM $1
