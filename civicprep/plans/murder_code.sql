-- The code of a murder flag.
CASE lower($1) WHEN 'false' THEN 0 WHEN 'true' THEN 1 ELSE 2 END
