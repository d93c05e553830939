, cur AS (
    SELECT location_id, yr, precipitation_sum AS mm FROM typed
    QUALIFY row_number() OVER (PARTITION BY location_id, d ORDER BY ingested_at DESC, precipitation_sum DESC NULLS LAST) = 1
),
years AS (
    SELECT location_id, yr, max(mm) AS x, row_number() OVER (PARTITION BY location_id ORDER BY max(mm)) AS i
    FROM cur GROUP BY location_id, yr HAVING count(mm) >= 330
),
fitted AS (
    SELECT location_id, n AS years, m, (2 * b / (n - 1) - m) / ln(2) AS scale
    FROM (SELECT location_id, count(*) AS n, avg(x) AS m, avg(x * (i - 1)) AS b FROM years GROUP BY location_id)
    WHERE n >= 2
)
SELECT location_id, t::INTEGER AS return_period, years,
       m - 0.5772156649 * scale - scale * ln(-ln(1 - 1 / t)) AS level_mm
FROM fitted, (VALUES (10.0::DOUBLE), (50.0::DOUBLE), (100.0::DOUBLE)) AS periods(t)
