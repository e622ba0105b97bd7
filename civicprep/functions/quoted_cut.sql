-- A line's fields: commas with an even number of quotes after them become line breaks, and are cut there.
string_split(
    array_to_string(
        list_reverse(list_transform(
            list_reverse(string_split($1, '"')),
            lambda piece, nth: CASE WHEN nth % 2 = 1 THEN replace(piece, ',', chr(10)) ELSE piece END
        )),
        '"'
    ),
    chr(10)
)
