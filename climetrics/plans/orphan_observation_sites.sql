SELECT location_id, count(*)::BIGINT AS row_count, min(d) AS first_date, max(d) AS last_date
FROM obs WHERE location_id NOT IN (SELECT location_id FROM weather_sites)
GROUP BY location_id
