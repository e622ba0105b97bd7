WITH
    bare AS (SELECT line FROM shooting_indexed),
    once AS (SELECT DISTINCT * EXCLUDE (line) FROM @shooting_values(bare))
SELECT * FROM @published_shooting(once)
