-- The month (1), day (2) or year (3) that a value starts with, or null.
TRY_CAST(regexp_extract($1, '^[ \t]*([0-9]{1,4})/([0-9]{1,4})/([0-9]{4})([^0-9]|$)', $2) AS INTEGER)
