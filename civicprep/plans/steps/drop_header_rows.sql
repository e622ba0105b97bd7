SELECT * FROM @housing_data_lines
