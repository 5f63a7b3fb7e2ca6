-- uses: plans.dim_vendor_scd2
SELECT * EXCLUDE (vendor_sk) FROM dim_vendor_scd2
