SELECT @audited_row_index(f[1]) AS row_index
FROM @housing_fields(housing_indexed)
WHERE @is_missing(f[35]) OR @is_missing(f[36]) OR len(list_filter(f[37:], lambda field: field <> '')) = 0
