SELECT line FROM @repaired_housing_lines
