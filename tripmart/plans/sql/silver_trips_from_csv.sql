-- uses: raw_trips=plans.csv_rows, plans.silver_trips
SELECT * EXCLUDE (loaded_at) FROM silver_trips
