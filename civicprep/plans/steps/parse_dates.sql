SELECT line_pos, InspectionDate, @to_date(InspectionDate) AS date FROM @project_housing
