-- The raw shooting lines that are not headers.
SELECT line_pos, file_name, line FROM shooting_raw WHERE @first_field(line) <> 'INCIDENT_KEY'
