-- A value trimmed and in lower case, or null if it is missing.
CASE WHEN NOT @is_missing($1) THEN lower(@trimmed($1)) END
