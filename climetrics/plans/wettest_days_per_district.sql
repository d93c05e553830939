, site_days AS (
    SELECT district, location_id, d, max(precipitation_sum) AS v
    FROM dtyped GROUP BY ALL HAVING count(precipitation_sum) > 0
)
SELECT district, position::INTEGER AS position, location_id, d AS record_date, v AS precipitation_sum FROM (
    SELECT *, row_number() OVER (PARTITION BY district ORDER BY v DESC, d, location_id) AS position FROM site_days
) WHERE position <= 3
