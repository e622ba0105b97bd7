SELECT
    cells_per_degree,
    @cell_of(place, cells_per_degree).cell_row AS cell_row,
    @cell_of(place, cells_per_degree).cell_col AS cell_col,
    count(*) FILTER (dataset = 'housing') AS housing_rows,
    count(*) FILTER (open_code = 1) AS open_rows,
    avg(severity) FILTER (severity >= 0) AS mean_severity,
    count(*) FILTER (dataset = 'shooting') AS shooting_rows,
    count(*) FILTER (murder_code = 1) AS murder_rows
FROM (SELECT *, unnest([64, 256, 1024]) AS cells_per_degree FROM @cleaned_events WHERE place IS NOT NULL)
GROUP BY ALL
