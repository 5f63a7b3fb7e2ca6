-- uses: plans.keyed_trips
SELECT * FROM keyed_trips WHERE failed_rules = ''
