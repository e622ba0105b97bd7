SELECT
    line_pos, @to_id(f[1]) AS violation_id, @to_id(f[2]) AS building_id, @to_id(f[3]) AS registration_id,
    f[4] AS boro_id, f[5] AS borough, f[6] AS house_number, f[7] AS low_house_number, f[8] AS high_house_number,
    f[9] AS street_name, f[10] AS street_code, f[11] AS postcode, f[12] AS apartment, f[13] AS story,
    f[14] AS block, f[15] AS lot, f[16] AS violation_class, f[17] AS inspection_date, f[18] AS approved_date,
    f[19] AS original_certify_by_date, f[20] AS original_correct_by_date, f[21] AS new_certify_by_date,
    f[22] AS new_correct_by_date, f[23] AS certified_date, f[24] AS order_number, f[25] AS notice_id,
    f[26] AS description, f[27] AS notice_issued_date, f[28] AS current_status_id, f[29] AS current_status,
    f[30] AS current_status_date, f[31] AS notice_type, f[32] AS violation_status, f[33] AS rent_impairing,
    f[34] AS latitude, f[35] AS longitude, f[36] AS community_board, f[37] AS council_district,
    f[38] AS census_tract, f[39] AS structure_number, f[40] AS tax_lot, f[41] AS neighborhood
FROM (
    SELECT line_pos, list_transform(@unwrapped_fields(line), lambda text: if(@is_missing(text), NULL, text)) AS f
    FROM @housing_data_lines
    WHERE @is_well_formed(line)
)
WHERE len(f) = 41 AND @to_id(f[1]) IS NOT NULL
