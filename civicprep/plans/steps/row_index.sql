SELECT line_pos, file_name, row_number() OVER (ORDER BY line_pos) AS row_index FROM @housing_data_lines
