-- The tidied shooting values as one text.
concat_ws(',', OCCUR_DATE, BORO, STATISTICAL_MURDER_FLAG, X_COORD_CD, Y_COORD_CD, Latitude, Longitude, Lon_Lat)
