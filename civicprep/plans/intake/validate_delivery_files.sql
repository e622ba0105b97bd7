WITH
    delivered AS (
        SELECT 'housing' AS dataset, *, @first_field(line) = 'ViolationID' AS is_header, 41 AS wanted FROM housing_raw
        UNION ALL
        SELECT 'shooting', *, @first_field(line) = 'INCIDENT_KEY', 21 FROM shooting_raw
    ),
    measured AS (SELECT *, @quote_count(line) % 2 = 1 AS odd, len(@quoted_cut(line)) AS width FROM delivered),
    usual AS (
        SELECT dataset, line AS usual_header FROM delivered WHERE is_header GROUP BY dataset, line
        QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY count(*) DESC, line) = 1
    )
SELECT
    dataset,
    file_name,
    count(*) AS line_count,
    count(*) FILTER (is_header) AS header_count,
    arg_min(is_header, line_pos) AS starts_with_header,
    bool_or(is_header AND line <> usual_header) AS header_differs,
    count(*) FILTER (NOT is_header AND odd) AS odd_quote_count,
    count(*) FILTER (NOT is_header AND NOT odd AND width < wanted) AS short_count,
    count(*) FILTER (NOT is_header AND NOT odd AND width = wanted) AS good_count,
    count(*) FILTER (NOT is_header AND NOT odd AND width > wanted) AS wide_count
FROM measured LEFT JOIN usual USING (dataset)
GROUP BY dataset, file_name
