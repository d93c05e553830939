SELECT district, season, total_precipitation_hours FROM (
    SELECT district, season, sum(precipitation_hours) AS total_precipitation_hours,
           row_number() OVER (PARTITION BY district ORDER BY sum(precipitation_hours) DESC NULLS LAST, season) AS rn
    FROM (SELECT *, CASE WHEN mo BETWEEN 4 AND 8 THEN 'Apr-Aug' ELSE 'Sep-Mar' END AS season FROM dtyped)
    GROUP BY district, season
) WHERE rn = 1
