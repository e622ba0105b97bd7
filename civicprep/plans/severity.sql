-- The severity of a status.
coalesce((SELECT known.severity FROM status_codes AS known WHERE known.status = @label($1)), -1)
