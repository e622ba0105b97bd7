SELECT line_pos, CurrentStatus, @severity(CurrentStatus) AS CurrentStatus_code FROM @project_housing
