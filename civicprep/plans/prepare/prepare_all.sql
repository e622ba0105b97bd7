-- The freshly numbered lines take the place of the staged tables.
WITH housing_indexed AS @index_housing, shooting_indexed AS @index_shooting
SELECT 'housing_preprocessed' AS output, line FROM @preprocess_housing
UNION ALL
SELECT 'housing_' || report, CASE report WHEN 'unique_val' THEN item ELSE item || chr(9) || coalesce(value, '') END
FROM @profile_housing
UNION ALL
SELECT 'shooting_' || report, item || chr(9) || coalesce(value, '') FROM @profile_shooting
UNION ALL
SELECT dataset || '_cleaned', line FROM @export_cleaned_sorted WHERE line_number > 1
