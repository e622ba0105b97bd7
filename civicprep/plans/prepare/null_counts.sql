-- Missing values per position of cut lines that should have a given width.
SELECT 'Column' || (nth - 1) AS column_name, count(*) AS null_count
FROM (SELECT f, unnest(generate_series(1, greatest(len(f), $2))) AS nth FROM $1)
WHERE @is_missing(f[nth])
GROUP BY nth
