-- uses: plans.published_trips
WITH earned AS (
    SELECT vendor_sk, count(*) AS trips, sum(total_amount) AS amount FROM published_trips GROUP BY vendor_sk
), versions AS (
    SELECT
        *,
        first(vendor_name) OVER (PARTITION BY vendor_id ORDER BY is_current DESC) AS current_name,
        sum(amount) OVER (PARTITION BY vendor_id) AS vendor_amount
    FROM dim_vendor_scd2 LEFT JOIN earned USING (vendor_sk)
)
SELECT
    vendor_id, version_no, vendor_name, current_name,
    coalesce(trips, 0) AS trip_count,
    coalesce(round(TRY_CAST(amount AS DECIMAL(38, 6)), 2)::DOUBLE, amount, 0) AS revenue,
    coalesce(round(TRY_CAST(vendor_amount AS DECIMAL(38, 6)), 2)::DOUBLE, vendor_amount, 0) AS vendor_revenue
FROM versions
