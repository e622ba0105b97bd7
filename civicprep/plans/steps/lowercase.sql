SELECT line_pos, lower(COLUMNS(* EXCLUDE (line_pos))) FROM @project_shooting
