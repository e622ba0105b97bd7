-- The first and last date of a field of cut lines.
SELECT
    unnest(['FirstDate', 'LastDate']) AS bound,
    unnest([strftime(min(parsed), '%m/%d/%Y'), strftime(max(parsed), '%m/%d/%Y')]) AS date
FROM (SELECT @to_date($2) AS parsed FROM $1)
