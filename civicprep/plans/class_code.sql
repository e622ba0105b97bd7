-- The code of a hazard class.
CASE @label($1) WHEN 'a' THEN 1 WHEN 'b' THEN 2 WHEN 'c' THEN 3 ELSE 0 END
