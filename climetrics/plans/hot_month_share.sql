, months AS (
    SELECT district, yr, mo,
           sum(round(temperature_2m_mean * 100)::HUGEINT) > 3000 * count(temperature_2m_mean) AS hot
    FROM dtyped GROUP BY district, yr, mo HAVING count(temperature_2m_mean) > 0
)
SELECT district, count(*)::INTEGER AS months, count_if(hot)::INTEGER AS hot_months,
       100.0 * count_if(hot) / count(*) AS pct_hot_months
FROM months GROUP BY district
