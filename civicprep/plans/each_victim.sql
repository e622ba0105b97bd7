-- One typed row per victim.
SELECT
    incident_key,
    @to_date(shootings.occur_date) AS occur_date,
    @label(boro) AS borough,
    @murder_code(statistical_murder_flag) AS murder_code,
    @to_place(latitude, longitude) AS place
FROM shootings
