WITH
    violation_texts AS (SELECT * EXCLUDE (violation_id, building_id, registration_id) FROM violations),
    shooting_texts AS (SELECT * EXCLUDE (incident_key) FROM shootings)
SELECT 'violations' AS table_name, * FROM @sparse_column_decisions(violation_texts)
UNION ALL
SELECT 'shootings', * FROM @sparse_column_decisions(shooting_texts)
