-- uses: plans.judged_trips
SELECT
    batch_id,
    count(failed_rules) AS total_rows,
    count(*) FILTER (failed_rules <> '') AS bad_rows,
    count(*) FILTER (failed_rules = '') AS good_rows,
    ((20000 * bad_rows + total_rows) // (2 * nullif(total_rows, 0))) / 100 AS bad_pct
FROM (SELECT DISTINCT batch_id FROM raw_trips) LEFT JOIN judged_trips USING (batch_id)
GROUP BY batch_id
