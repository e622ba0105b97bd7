-- Every cell of the text columns of both fielded tables.
SELECT 'violations' AS table_name, column_name, value
FROM (SELECT * EXCLUDE (violation_id, building_id, registration_id) FROM violations)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'shootings', column_name, value
FROM (SELECT * EXCLUDE (incident_key) FROM shootings)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
