SELECT CAST(@quote_segments(line) AS INTEGER) AS segments, count(*) AS line_count
FROM @housing_data_lines
GROUP BY ALL
