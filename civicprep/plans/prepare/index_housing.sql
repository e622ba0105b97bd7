SELECT * FROM @numbered_lines(@repaired_housing_lines)
