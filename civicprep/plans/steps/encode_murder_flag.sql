SELECT line_pos, STATISTICAL_MURDER_FLAG, @murder_code(STATISTICAL_MURDER_FLAG) AS STATISTICAL_MURDER_FLAG_code
FROM @project_shooting
