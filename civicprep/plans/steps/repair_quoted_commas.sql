SELECT line_pos, @flattened_line(line) AS line FROM @housing_data_lines
