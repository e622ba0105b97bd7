SELECT * FROM @numbered_lines(@shooting_data_lines)
