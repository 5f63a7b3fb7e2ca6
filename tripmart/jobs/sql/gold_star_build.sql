-- uses: plans.fact_trips, plans.dim_date, plans.daily_zone_summary
SELECT table_name, row_count, row_count - complete_rows AS rows_with_null
FROM (VALUES
    ('dim_date', (SELECT count(*) FROM dim_date),
        (SELECT count(*) FROM dim_date WHERE COLUMNS(*) IS NOT NULL)),
    ('dim_vendor', (SELECT count(*) FROM dim_vendor_scd2),
        (SELECT count(*) FROM dim_vendor_scd2 WHERE COLUMNS(*) IS NOT NULL)),
    ('dim_taxi_zone', (SELECT count(*) FROM dim_taxi_zone),
        (SELECT count(*) FROM dim_taxi_zone WHERE COLUMNS(*) IS NOT NULL)),
    ('dim_rate_code', (SELECT count(*) FROM dim_rate_code),
        (SELECT count(*) FROM dim_rate_code WHERE COLUMNS(*) IS NOT NULL)),
    ('dim_payment_type', (SELECT count(*) FROM dim_payment_type),
        (SELECT count(*) FROM dim_payment_type WHERE COLUMNS(*) IS NOT NULL)),
    ('dim_time_block', (SELECT count(*) FROM dim_time_block),
        (SELECT count(*) FROM dim_time_block WHERE COLUMNS(*) IS NOT NULL)),
    ('fact_trips', (SELECT count(*) FROM fact_trips),
        (SELECT count(*) FROM fact_trips WHERE COLUMNS(*) IS NOT NULL)),
    ('fact_daily_zone_summary', (SELECT count(*) FROM daily_zone_summary),
        (SELECT count(*) FROM daily_zone_summary WHERE COLUMNS(*) IS NOT NULL))
) AS layer (table_name, row_count, complete_rows)
