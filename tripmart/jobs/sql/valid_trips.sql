-- uses: plans.judged_trips
SELECT * EXCLUDE (failed_rules) FROM judged_trips WHERE failed_rules = ''
