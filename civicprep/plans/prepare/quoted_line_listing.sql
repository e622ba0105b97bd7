SELECT line FROM @housing_data_lines WHERE @quote_segments(line) = 3
