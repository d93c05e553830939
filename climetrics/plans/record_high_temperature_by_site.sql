, rec AS (
    SELECT location_id, max(temperature_2m_max) AS record_max FROM typed GROUP BY location_id
    HAVING count(temperature_2m_max) > 0
)
SELECT location_id, record_max, min(d) AS first_date, count(DISTINCT d)::BIGINT AS days_at_record
FROM typed JOIN rec USING (location_id)
WHERE temperature_2m_max = record_max
GROUP BY location_id, record_max
