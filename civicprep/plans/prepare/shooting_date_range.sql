WITH cut AS (SELECT @quoted_cut(line) AS f FROM shooting_indexed)
SELECT * FROM @date_range(cut, f[3])
