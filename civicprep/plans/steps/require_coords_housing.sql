SELECT * EXCLUDE (line) FROM @housing_values(housing_indexed)
