-- A line's fields with quoted ones unwrapped.
list_transform(@quoted_cut($1), lambda field: @unwrapped(field))
