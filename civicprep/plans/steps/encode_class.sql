SELECT line_pos, Class, @class_code(Class) AS Class_code FROM @project_housing
