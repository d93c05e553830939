SELECT district, yr AS year, CASE WHEN mo BETWEEN 4 AND 8 THEN 'Apr-Aug' ELSE 'Sep-Mar' END AS season,
       sum(precipitation_sum) AS precipitation_mm,
       sum(precipitation_hours) AS precipitation_hours,
       count(DISTINCT CASE WHEN precipitation_hours > 0 THEN (location_id, d) END)::BIGINT AS wet_site_days
FROM dtyped GROUP BY ALL
