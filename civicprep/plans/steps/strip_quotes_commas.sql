SELECT * REPLACE (
    @without_punctuation(OCCUR_DATE) AS OCCUR_DATE,
    @without_punctuation(BORO) AS BORO,
    @without_punctuation(STATISTICAL_MURDER_FLAG) AS STATISTICAL_MURDER_FLAG,
    @without_punctuation(X_COORD_CD) AS X_COORD_CD,
    @without_punctuation(Y_COORD_CD) AS Y_COORD_CD,
    @without_punctuation(Latitude) AS Latitude,
    @without_punctuation(Longitude) AS Longitude,
    @without_punctuation(Lon_Lat) AS Lon_Lat
)
FROM @project_shooting
