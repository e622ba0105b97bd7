WITH usable AS (SELECT * EXCLUDE (line_pos) FROM @require_coords_shooting)
SELECT * FROM @published_shooting(usable)
