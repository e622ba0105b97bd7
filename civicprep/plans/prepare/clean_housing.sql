WITH
    bare AS (SELECT line FROM housing_indexed),
    once AS (SELECT DISTINCT * EXCLUDE (line) FROM @housing_values(bare))
SELECT * FROM @published_housing(once)
