-- The number of pieces between a line's quotes, without empty pieces at its end.
CASE WHEN $1 = '' THEN 1 WHEN rtrim($1, '"') = '' THEN 0 ELSE len(string_split(rtrim($1, '"'), '"')) END
