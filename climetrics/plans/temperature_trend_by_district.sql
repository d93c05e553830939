, annual AS (
    SELECT district, yr, avg(temperature_2m_mean) AS m FROM dtyped GROUP BY ALL HAVING count(temperature_2m_mean) > 0
)
SELECT district, count(*)::INTEGER AS years, min(yr) AS first_year, max(yr) AS last_year,
       regr_slope(m, yr::DOUBLE) AS slope_per_year
FROM annual GROUP BY district HAVING count(*) >= 2
