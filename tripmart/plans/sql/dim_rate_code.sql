SELECT
    (row_number() OVER (ORDER BY rate_code_id NULLS FIRST))::INTEGER AS rate_code_sk,
    rate_code_id,
    min(trim(rate_code_name, ' ')) AS rate_code_name
FROM rate_codes
GROUP BY rate_code_id
