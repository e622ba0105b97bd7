-- The code of an open or rent-impairing flag.
CASE WHEN @label($1) IN ('open', 'y') THEN 1 WHEN @label($1) IN ('close', 'n') THEN 0 ELSE -1 END
