-- Whether a line is strict CSV.
regexp_full_match($1, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*')
