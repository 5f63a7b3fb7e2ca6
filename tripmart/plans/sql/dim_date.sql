SELECT DISTINCT
    pickup_datetime::DATE AS date_actual,
    strftime(date_actual, '%Y%m%d')::INTEGER AS date_key,
    year(date_actual)::INTEGER AS year,
    month(date_actual)::INTEGER AS month,
    day(date_actual)::INTEGER AS day,
    dayname(date_actual) AS day_name,
    weekofyear(date_actual)::INTEGER AS week_of_year
FROM raw_trips
WHERE pickup_datetime IS NOT NULL
