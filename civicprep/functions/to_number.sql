-- A plain decimal as a double, or null.
CASE WHEN regexp_full_match(@trimmed($1), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(@trimmed($1) AS DOUBLE) END
