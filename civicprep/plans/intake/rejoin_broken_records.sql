-- Walks line by line from each line that must start a record, tracking whether a quote is open.
WITH RECURSIVE
    placed AS MATERIALIZED (
        SELECT
            *,
            row_number() OVER (PARTITION BY file_name ORDER BY line_pos) AS nth,
            @quote_count(line) % 2 = 1 AS odd,
            @first_field(line) = 'ViolationID' AS is_header,
            nth = 1 OR is_header OR regexp_matches(line, '^[0-9]+,') AS must_start
        FROM housing_raw
    ),
    walk AS (
        SELECT file_name, nth, line, line_pos AS first_pos, odd AS is_open, is_header FROM placed WHERE must_start
        UNION ALL
        SELECT
            placed.file_name,
            placed.nth,
            placed.line,
            if(walk.is_open, walk.first_pos, placed.line_pos),
            walk.is_open <> placed.odd,
            false
        FROM walk JOIN placed ON placed.file_name = walk.file_name AND placed.nth = walk.nth + 1
        WHERE NOT placed.must_start
    )
SELECT
    first_pos AS line_pos,
    file_name,
    count(*) AS line_count,
    string_agg(line, ' ' ORDER BY nth) AS record,
    NOT arg_max(is_open, nth) AS balanced
FROM walk
GROUP BY first_pos, file_name
HAVING NOT bool_or(is_header)
