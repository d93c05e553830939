, seasons AS (
    SELECT district, yr AS year, CASE WHEN mo BETWEEN 4 AND 8 THEN 'Apr-Aug' ELSE 'Sep-Mar' END AS season, precipitation_sum, precipitation_hours
    FROM dtyped
)
SELECT district, year, season, count(*) AS row_count,
       sum(precipitation_sum) AS precipitation_mm, sum(precipitation_hours) AS precipitation_hours
FROM seasons GROUP BY CUBE (district, year, season)
HAVING count(*) > 0
