-- The tidied values of each usable raw housing line, with its position and file.
WITH numbered AS (SELECT * REPLACE ('1,' || line AS line) FROM @repaired_housing_lines)
SELECT * EXCLUDE (line) FROM @housing_values(numbered)
