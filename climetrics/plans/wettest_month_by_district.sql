SELECT district, month, total_precipitation_hours FROM (
    SELECT district, mo AS month, sum(precipitation_hours) AS total_precipitation_hours,
           row_number() OVER (PARTITION BY district ORDER BY sum(precipitation_hours) DESC NULLS LAST, mo) AS rn
    FROM dtyped GROUP BY district, mo
) WHERE rn = 1
