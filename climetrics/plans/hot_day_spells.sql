, cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY location_id, d ORDER BY ingested_at DESC, temperature_2m_max DESC NULLS LAST) AS rn
        FROM typed
    ) WHERE rn = 1
)
, flagged AS (
    SELECT location_id, d, temperature_2m_max FROM cur WHERE temperature_2m_max > 32
), runs AS (
    SELECT *, d - (row_number() OVER (PARTITION BY location_id ORDER BY d))::INTEGER AS grp FROM flagged
), spells AS (
    SELECT location_id, min(d) AS start_date, max(d) AS end_date, count(*)::INTEGER AS days, max(temperature_2m_max) AS peak
    FROM runs GROUP BY location_id, grp
)
SELECT location_id, start_date, end_date, days, peak FROM spells WHERE days >= 3
