WITH
    aligned AS @align_date_ranges,
    placed AS (SELECT * FROM aligned JOIN @enclosing_postcodes(aligned) USING (latitude, longitude)),
    figures AS (
        SELECT
            postcode,
            count(*) FILTER (dataset = 'housing') AS housing_rows,
            CAST(coalesce(sum(severity) FILTER (severity >= 0), 0) AS BIGINT) AS severity_total,
            count(*) FILTER (dataset = 'shooting') AS shooting_rows,
            count(*) FILTER (murder_code = 1) AS murder_rows
        FROM postcode_areas LEFT JOIN placed USING (postcode)
        GROUP BY postcode
    )
SELECT
    *,
    100 - 20 * @score_cost(housing_rows) - 30 * @score_cost(severity_total)
        - 30 * @score_cost(shooting_rows) - 20 * @score_cost(murder_rows) AS score
FROM figures
