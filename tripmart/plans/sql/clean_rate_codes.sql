-- uses: plans.dim_rate_code
SELECT rate_code_id, rate_code_name FROM dim_rate_code
