-- uses: plans.judged_trips, plans.dim_vendor_scd2
WITH loads AS (
    SELECT vendor_id, count(*) AS raw_rows, nullif(max(gap), 0)::INTEGER AS longest_gap_days
    FROM (
        SELECT vendor_id, loaded_at::DATE - lag(loaded_at::DATE) OVER (PARTITION BY vendor_id ORDER BY loaded_at) AS gap
        FROM raw_trips
    )
    GROUP BY vendor_id
), trips AS (
    SELECT vendor_id, count(*) AS trip_count, count(*) FILTER (failed_rules <> '') AS bad_trips
    FROM judged_trips
    GROUP BY vendor_id
)
SELECT
    loads.vendor_id, vendor_name, raw_rows, trip_count,
    raw_rows - trip_count AS duplicate_rows,
    bad_trips,
    bad_trips / trip_count AS bad_share,
    rank() OVER (ORDER BY bad_trips DESC) AS bad_rank,
    longest_gap_days
FROM loads
JOIN trips ON trips.vendor_id IS NOT DISTINCT FROM loads.vendor_id
LEFT JOIN dim_vendor_scd2 AS vendor ON vendor.vendor_id = loads.vendor_id AND is_current = 1
