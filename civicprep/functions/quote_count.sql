-- The number of quotes in a text.
len(string_split($1, '"')) - 1
