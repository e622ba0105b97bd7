WITH streets AS (
    SELECT
        borough,
        street_name,
        count(*) AS open_violations,
        count(DISTINCT building_id) AS buildings,
        count(*) FILTER (rent_code = 1) AS rent_impairing,
        CAST(sum(greatest(severity, 0)) AS BIGINT) AS severity_total
    FROM @each_violation
    WHERE open_code = 1 AND borough IS NOT NULL AND street_name IS NOT NULL
    GROUP BY borough, street_name
)
SELECT borough, CAST(row_number() OVER worst_first AS INTEGER) AS street_rank, * EXCLUDE (borough)
FROM streets
WINDOW worst_first AS (PARTITION BY borough ORDER BY severity_total DESC, open_violations DESC, street_name)
QUALIFY street_rank <= 20
