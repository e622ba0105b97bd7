SELECT @audited_row_index(f[1]) AS row_index
FROM @shooting_fields(shooting_indexed)
WHERE @trimmed(f[20]) = '' OR @trimmed(f[21]) = '' OR len(list_filter(f[22:], lambda field: field <> '')) = 0
