-- The decision on each column of a table of text columns.
WITH
    cells AS MATERIALIZED (
        SELECT nth, column_name, if(@is_missing(value), NULL, value) AS present
        FROM (SELECT row_number() OVER () AS nth, * FROM $1)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (nth))))
    ),
    decided AS (
        SELECT column_name, (count(*) - count(present)) / count(*) AS missing_share, missing_share <= 0.05 AS kept
        FROM cells
        GROUP BY column_name
    ),
    narrowed AS (
        SELECT DISTINCT list(present ORDER BY column_name) FROM cells JOIN decided USING (column_name)
        WHERE kept
        GROUP BY nth
    )
SELECT *, (SELECT count(*) FROM narrowed) AS narrowed_rows FROM decided
