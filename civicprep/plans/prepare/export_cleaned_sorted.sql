SELECT
    'housing' AS dataset,
    1 + row_number() OVER (ORDER BY sort_text) AS line_number,
    lower(sort_text) || 'POINT (' || lower(Latitude) || ' ' || lower(Longitude) || ')' AS line
FROM (SELECT DISTINCT @housing_sort_text AS sort_text, Latitude, Longitude FROM @housing_values(housing_indexed))
UNION ALL
SELECT 'housing', 1, 'Borough,StreetName,Postcode,Class,InspectionDate,CurrentStatus,ViolationStatus,'
    || 'RentImpairing,Latitude,Longitude,POINT'
UNION ALL
SELECT 'shooting', 1 + row_number() OVER (ORDER BY sort_text), lower(sort_text)
FROM (SELECT DISTINCT @shooting_sort_text AS sort_text FROM @shooting_values(shooting_indexed))
UNION ALL
SELECT 'shooting', 1, 'OCCUR_DATE,BORO,STATISTICAL_MURDER_FLAG,X_COORD_CD,Y_COORD_CD,Latitude,Longitude,Lon_Lat'
