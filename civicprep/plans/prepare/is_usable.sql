-- Whether a tidied field will still be present in lower case.
lower($1) <> '(null)' AND @trimmed($1) <> ''
