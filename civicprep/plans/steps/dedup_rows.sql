SELECT DISTINCT * EXCLUDE (line_pos) FROM @require_coords_shooting
