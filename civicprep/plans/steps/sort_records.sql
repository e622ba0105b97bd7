WITH ranked AS (SELECT *, row_number() OVER (ORDER BY @shooting_sort_text) AS sort_rank FROM @dedup_rows)
SELECT * FROM @published_shooting(ranked)
