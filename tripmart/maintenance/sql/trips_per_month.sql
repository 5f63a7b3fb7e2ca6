-- uses: jobs.valid_trips
-- What compaction reports, without the file counts.
SELECT
    date_trunc('month', trip_date)::DATE AS trip_month,
    min(trip_date) AS first_date,
    max(trip_date) AS last_date,
    count(*) AS trip_count,
    sum(total_amount) AS total_revenue
FROM valid_trips
GROUP BY ALL
