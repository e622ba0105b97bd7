-- A line with its single quoted stretch flattened, if it has one.
CASE WHEN @quote_segments($1) = 3
    THEN split_part($1, '"', 1) || replace(split_part($1, '"', 2), ',', '') || split_part($1, '"', 3)
    ELSE $1
END
