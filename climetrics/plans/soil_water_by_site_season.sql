, rain AS (
    SELECT location_id, d, precipitation_sum AS mm FROM typed
    QUALIFY row_number() OVER (PARTITION BY location_id, d ORDER BY ingested_at DESC, precipitation_sum DESC NULLS LAST) = 1
)
, loss AS (
    SELECT location_id, d, et0_fao_evapotranspiration AS mm FROM typed
    QUALIFY row_number() OVER (PARTITION BY location_id, d ORDER BY ingested_at DESC, et0_fao_evapotranspiration DESC NULLS LAST) = 1
)
, spans AS (SELECT location_id, min(d) AS first_day, max(d) AS last_day FROM typed GROUP BY location_id)
, changes AS (
    SELECT location_id, d, rain.mm AS gained, loss.mm AS lost
    FROM rain JOIN loss USING (location_id, d) WHERE rain.mm IS NOT NULL AND loss.mm IS NOT NULL
)
, levels AS (
    SELECT * FROM (
        WITH RECURSIVE soil AS (
            SELECT location_id, (first_day - INTERVAL 1 DAY)::DATE AS d, last_day, 100.0::DOUBLE AS water FROM spans
            UNION ALL
            SELECT s.location_id, (s.d + INTERVAL 1 DAY)::DATE, s.last_day,
                   least(100.0, greatest(0.0, s.water + coalesce(c.gained, 0) - coalesce(c.lost, 0)))::DOUBLE
            FROM soil s LEFT JOIN changes c ON c.location_id = s.location_id AND c.d = (s.d + INTERVAL 1 DAY)::DATE
            WHERE s.d < s.last_day
        )
        SELECT soil.location_id, soil.d, soil.water FROM soil JOIN spans USING (location_id) WHERE soil.d >= spans.first_day
    )
)
SELECT location_id, year(d)::INTEGER AS year, CASE WHEN month(d) BETWEEN 4 AND 8 THEN 'Apr-Aug' ELSE 'Sep-Mar' END AS season,
       count(*) AS days, count(*) FILTER (water < 50 - 1e-6) AS dry_days, round(min(water), 6) AS lowest_mm
FROM levels GROUP BY ALL
