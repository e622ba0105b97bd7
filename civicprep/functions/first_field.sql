-- A line's text before its first comma or quote.
regexp_extract($1, '^[^,"]*')
