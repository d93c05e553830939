, cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY location_id, d ORDER BY ingested_at DESC, precipitation_sum DESC NULLS LAST) AS rn
        FROM typed
    ) WHERE rn = 1
)
, rolling AS (
    SELECT location_id, d, yr,
           sum(round(coalesce(precipitation_sum, 0) * 100)::HUGEINT) OVER (
               PARTITION BY location_id ORDER BY d RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS t100
    FROM cur
)
SELECT location_id, yr AS year, max(t100)::DOUBLE / 100 AS max_7day_mm, arg_min(d, (-t100, d)) AS end_date
FROM rolling GROUP BY location_id, yr
