, totals AS (
    SELECT district, sum(precipitation_hours) AS total_precipitation_hours
    FROM obs JOIN lookup USING (location_id)
    GROUP BY district
    HAVING count(precipitation_hours) > 0
)
SELECT (row_number() OVER (ORDER BY total_precipitation_hours DESC, district))::INTEGER AS rank,
       district, total_precipitation_hours
FROM totals ORDER BY rank LIMIT 5
