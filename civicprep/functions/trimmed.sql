-- A value without spaces and control characters at its ends.
regexp_replace($1, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
