SELECT
    line_pos, CAST(len(f) AS INTEGER) AS width, @to_id(f[1]) AS incident_key, f[2] AS occur_date,
    f[3] AS occur_time, f[4] AS boro, f[5] AS place_side, f[6] AS precinct, f[7] AS jurisdiction_code,
    f[8] AS place_class, f[9] AS place_desc, f[10] AS statistical_murder_flag, f[11] AS perp_age_group,
    f[12] AS perp_sex, f[13] AS perp_race, f[14] AS vic_age_group, f[15] AS vic_sex, f[16] AS vic_race,
    f[17] AS x_coord_cd, f[18] AS y_coord_cd, f[19] AS latitude, f[20] AS longitude, f[21] AS lon_lat
FROM (SELECT line_pos, @unwrapped_fields(line) AS f FROM @shooting_data_lines)
