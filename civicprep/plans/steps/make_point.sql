SELECT line_pos, Latitude, Longitude, 'POINT (' || Latitude || ' ' || Longitude || ')' AS POINT
FROM @require_coords_housing
