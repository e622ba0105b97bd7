-- The text that a field wrapped in quotes stands for.
CASE WHEN regexp_full_match($1, '".*"') THEN replace(substr($1, 2, length($1) - 2), '""', '"') ELSE $1 END
