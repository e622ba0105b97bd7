-- The grid cell of a place, for a number of cells per degree.
{'cell_row': CAST(floor($2 * $1.latitude) AS INTEGER), 'cell_col': CAST(floor($2 * $1.longitude) AS INTEGER)}
