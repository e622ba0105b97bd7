SELECT
    CAST(grouping(borough, class_code, inspection_year) AS INTEGER) AS rollup_level,
    borough,
    class_code,
    inspection_year,
    count(*) AS violations,
    count(*) FILTER (open_code = 1) AS open_violations,
    count(DISTINCT building_id) AS buildings,
    avg(severity) FILTER (severity >= 0) AS mean_severity
FROM (SELECT *, CAST(year(inspection_date) AS INTEGER) AS inspection_year FROM @each_violation)
GROUP BY CUBE (borough, class_code, inspection_year)
HAVING count(*) > 0
