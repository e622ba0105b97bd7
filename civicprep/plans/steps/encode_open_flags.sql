SELECT
    line_pos,
    ViolationStatus,
    RentImpairing,
    @flag_code(ViolationStatus) AS ViolationStatus_code,
    @flag_code(RentImpairing) AS RentImpairing_code
FROM @project_housing
