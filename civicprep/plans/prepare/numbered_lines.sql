-- Lines with their row number before them.
SELECT row_index, row_index || ',' || line AS line
FROM (SELECT row_number() OVER (ORDER BY line_pos) AS row_index, line FROM $1)
