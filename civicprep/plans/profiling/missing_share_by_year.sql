SELECT
    occur_year,
    column_name,
    count(*) AS row_count,
    count(*) FILTER (@is_missing(value)) AS missing_count,
    missing_count / row_count AS missing_share
FROM (SELECT CAST(year(@to_date(occur_date)) AS INTEGER) AS occur_year, * EXCLUDE (incident_key) FROM shootings)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (occur_year))))
GROUP BY occur_year, column_name
