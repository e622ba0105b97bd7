-- A line's fields, cut at every comma.
string_split($1, ',')
