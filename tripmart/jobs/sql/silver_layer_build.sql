-- uses: plans.silver_trips, plans.silver_vendors, plans.silver_vendor_changes
-- uses: plans.dim_taxi_zone, plans.dim_rate_code, plans.dim_payment_type
SELECT *
FROM (VALUES
    ('trips', (SELECT count(*) FROM raw_trips), (SELECT count(*) FROM silver_trips)),
    ('taxi_vendors', (SELECT count(*) FROM taxi_vendors), (SELECT count(*) FROM silver_vendors)),
    ('vendor_name_changes', (SELECT count(*) FROM vendor_name_changes), (SELECT count(*) FROM silver_vendor_changes)),
    ('taxi_zones', (SELECT count(*) FROM taxi_zones), (SELECT count(*) FROM dim_taxi_zone)),
    ('rate_codes', (SELECT count(*) FROM rate_codes), (SELECT count(*) FROM dim_rate_code)),
    ('payment_types', (SELECT count(*) FROM payment_types), (SELECT count(*) FROM dim_payment_type))
) AS layer (table_name, rows_in, rows_out)
