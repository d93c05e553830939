, cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY location_id, d ORDER BY ingested_at DESC, precipitation_sum DESC NULLS LAST) AS rn
        FROM typed
    ) WHERE rn = 1
)
, flagged AS (
    SELECT location_id, d, precipitation_sum FROM cur WHERE precipitation_sum = 0
), runs AS (
    SELECT *, d - (row_number() OVER (PARTITION BY location_id ORDER BY d))::INTEGER AS grp FROM flagged
), spells AS (
    SELECT location_id, min(d) AS start_date, max(d) AS end_date, count(*)::INTEGER AS days
    FROM runs GROUP BY location_id, grp
)
SELECT location_id, year(start_date)::INTEGER AS year, max(days) AS longest_days,
       arg_min(start_date, (-days, start_date)) AS start_date
FROM spells GROUP BY location_id, year(start_date)
