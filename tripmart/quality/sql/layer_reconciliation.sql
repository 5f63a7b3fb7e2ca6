-- uses: plans.judged_copies
WITH fates AS (
    SELECT *, CASE
        WHEN row_number() OVER (
            PARTITION BY vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id
            ORDER BY loaded_at, passenger_count, trip_distance, rate_code_id, payment_type, fare_amount, extra,
                tip_amount, tolls_amount, total_amount, batch_id, source_file
        ) > 1 THEN 'duplicate'
        WHEN failed_rules <> '' THEN 'quarantined'
        ELSE 'published'
    END AS fate
    FROM judged_copies
), totals AS (
    SELECT
        batch_id, source_file,
        count(*) AS raw_rows,
        count(*) FILTER (fate = 'duplicate') AS duplicate_rows,
        count(*) FILTER (fate = 'quarantined') AS quarantined_rows,
        count(*) FILTER (fate = 'published') AS published_rows,
        sum(total_amount) AS raw_amount,
        sum(total_amount) FILTER (fate = 'duplicate') AS duplicate_amount,
        sum(total_amount) FILTER (fate = 'quarantined') AS quarantined_amount,
        sum(total_amount) FILTER (fate = 'published') AS published_amount
    FROM fates
    GROUP BY ALL
)
SELECT
    batch_id, source_file, COLUMNS('.*_rows'),
    coalesce(round(TRY_CAST(COLUMNS('.*_amount') AS DECIMAL(38, 6)), 2)::DOUBLE, COLUMNS('.*_amount'), 0) AS "\0"
FROM totals
