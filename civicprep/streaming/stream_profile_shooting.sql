WITH cut AS (SELECT @quoted_cut(numbered) AS f FROM (SELECT '1,' || line AS numbered FROM @shooting_data_lines))
SELECT 'nulls' AS report, column_name AS item, CAST(null_count AS VARCHAR) AS value FROM @null_counts(cut, 22)
UNION ALL
SELECT 'dates', bound, date FROM @date_range(cut, f[3])
