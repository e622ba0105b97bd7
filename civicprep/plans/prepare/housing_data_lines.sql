-- The raw housing lines that are not headers.
SELECT line_pos, file_name, line FROM housing_raw WHERE @first_field(line) <> 'ViolationID'
