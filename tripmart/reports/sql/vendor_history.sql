-- uses: plans.dim_vendor_scd2
SELECT * EXCLUDE (vendor_sk, version_no, is_current), if(is_current = 1, 'Active', 'Historical') AS status
FROM dim_vendor_scd2
ORDER BY vendor_id NULLS FIRST, effective_date, end_date
