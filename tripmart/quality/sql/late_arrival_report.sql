-- uses: plans.silver_trips
SELECT
    batch_id,
    CASE
        WHEN delay IS NULL THEN 'UNDATED'
        WHEN delay < 0 THEN 'FUTURE'
        WHEN delay <= 1 THEN 'ON_TIME'
        WHEN delay <= 7 THEN 'WEEK'
        WHEN delay <= 30 THEN 'MONTH'
        ELSE 'OLDER'
    END AS delay_band,
    count(*) AS trip_count,
    count(*) / sum(count(*)) OVER (PARTITION BY batch_id) AS batch_share,
    count(DISTINCT trip_date) AS date_count,
    max(delay)::INTEGER AS max_delay_days
FROM (SELECT *, loaded_at::DATE - trip_date AS delay FROM silver_trips)
GROUP BY batch_id, delay_band
