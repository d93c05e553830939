, annual AS (
    SELECT district, yr, sum(round(precipitation_sum * 100)::HUGEINT) AS s100
    FROM dtyped GROUP BY district, yr HAVING count(precipitation_sum) > 0
)
SELECT c.district, c.yr AS year, c.s100::DOUBLE / 100 AS total_mm, p.s100::DOUBLE / 100 AS previous_mm,
       (c.s100 - p.s100)::DOUBLE / 100 AS change_mm,
       CASE WHEN p.s100 <> 0 THEN 100.0 * (c.s100 - p.s100) / p.s100 END AS pct_change
FROM annual c LEFT JOIN annual p ON p.district = c.district AND p.yr = c.yr - 1
