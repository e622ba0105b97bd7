-- A tidied field as the cleaners publish it.
nullif(lower($1), '(null)')
