-- uses: plans.silver_vendors, plans.silver_vendor_changes, plans.clean_zones, plans.clean_rate_codes
-- uses: plans.clean_payment_types
-- The members of all cleaned lookups, with the names and values of their other columns in the order of the names.
SELECT 'taxi_vendors' AS table_name, vendor_id AS id_value, NULL::DATE AS change_date,
    ['vendor_code', 'vendor_name'] AS names, [vendor_code, vendor_name] AS cells
FROM silver_vendors
UNION ALL
SELECT 'vendor_name_changes', vendor_id, change_date,
    ['change_reason', 'new_name', 'old_name'], [change_reason, new_name, old_name]
FROM silver_vendor_changes
UNION ALL SELECT 'taxi_zones', location_id, NULL, ['borough', 'zone'], [borough, zone] FROM clean_zones
UNION ALL SELECT 'rate_codes', rate_code_id, NULL, ['rate_code_name'], [rate_code_name] FROM clean_rate_codes
UNION ALL
SELECT 'payment_types', payment_type_id, NULL, ['payment_type_name'], [payment_type_name] FROM clean_payment_types
