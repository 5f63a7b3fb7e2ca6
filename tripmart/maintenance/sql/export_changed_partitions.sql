-- uses: jobs.valid_trips
SELECT
    trip_date,
    count(*) FILTER (loaded_at < TIMESTAMP '2019-05-01') AS rows_before,
    count(*) AS rows_after,
    CASE WHEN rows_before = 0 THEN 'NEW' WHEN rows_before = rows_after THEN 'UNCHANGED' ELSE 'REWRITTEN' END
        AS export_action
FROM valid_trips
GROUP BY trip_date
