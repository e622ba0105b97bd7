-- A field without its outer quotes and its commas.
replace(regexp_replace(regexp_replace($1, '^"', ''), '"$', ''), ',', '')
