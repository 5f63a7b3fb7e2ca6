-- uses: jobs.silver_layer_build, jobs.gold_star_build
SELECT 'bronze' AS layer, table_name, rows_in AS row_count FROM silver_layer_build
UNION ALL SELECT 'silver', table_name, rows_out FROM silver_layer_build
UNION ALL SELECT 'gold', table_name, row_count FROM gold_star_build
