, means AS (
    SELECT district, CASE WHEN count(temperature_2m_max) > 0 THEN (CASE WHEN sum(round(temperature_2m_max * 100)::HUGEINT) >= 0 THEN ((2 * sum(round(temperature_2m_max * 100)::HUGEINT) * 100 + 100 * count(temperature_2m_max)) // (200 * count(temperature_2m_max))) ELSE -((2 * (-sum(round(temperature_2m_max * 100)::HUGEINT)) * 100 + 100 * count(temperature_2m_max)) // (200 * count(temperature_2m_max))) END)::DOUBLE / 100 END AS avg_max_temperature
    FROM obs JOIN lookup USING (location_id)
    GROUP BY district
)
SELECT (row_number() OVER (ORDER BY avg_max_temperature DESC, district))::INTEGER AS rank,
       district, avg_max_temperature
FROM means
WHERE avg_max_temperature IS NOT NULL
ORDER BY rank
LIMIT 10
