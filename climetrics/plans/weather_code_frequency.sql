SELECT district, yr AS year, weather_code, count(*)::BIGINT AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY district, yr) AS share
FROM dtyped WHERE weather_code IS NOT NULL
GROUP BY district, yr, weather_code
