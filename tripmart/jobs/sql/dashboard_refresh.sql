-- uses: reports.kpi_summary, reports.daily_revenue, reports.trips_by_borough
-- uses: reports.trips_by_payment_type, reports.trips_by_time_block, reports.trips_by_fare_category
-- uses: reports.top_pickup_zones, reports.vendor_history, reports.latest_trips
SELECT panel, row_count, trips_counted::BIGINT AS trips_counted
FROM (
    SELECT 'kpi_summary', count(*), sum(total_trips) FROM kpi_summary
    UNION ALL SELECT 'daily_revenue', count(*), NULL FROM daily_revenue
    UNION ALL SELECT 'trips_by_borough', count(*), sum(trip_count) FROM trips_by_borough
    UNION ALL SELECT 'trips_by_payment_type', count(*), sum(cnt) FROM trips_by_payment_type
    UNION ALL SELECT 'trips_by_time_block', count(*), sum(trip_count) FROM trips_by_time_block
    UNION ALL SELECT 'trips_by_fare_category', count(*), sum(trip_count) FROM trips_by_fare_category
    UNION ALL SELECT 'top_pickup_zones', count(*), sum(trip_count) FROM top_pickup_zones
    UNION ALL SELECT 'vendor_history', count(*), NULL FROM vendor_history
    UNION ALL SELECT 'latest_trips', count(*), NULL FROM latest_trips
) AS panels (panel, row_count, trips_counted)
