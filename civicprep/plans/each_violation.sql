-- One typed row per violation.
SELECT
    violation_id,
    building_id,
    @label(v.borough) AS borough,
    @label(v.street_name) AS street_name,
    @label(v.postcode) AS postcode,
    @to_date(v.inspection_date) AS inspection_date,
    @to_date(current_status_date) AS status_date,
    @class_code(violation_class) AS class_code,
    @severity(current_status) AS severity,
    @flag_code(violation_status) AS open_code,
    @flag_code(rent_impairing) AS rent_code,
    @to_place(latitude, longitude) AS place
FROM (SELECT DISTINCT * FROM violations) AS v
