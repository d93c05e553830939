, site_days AS (
    SELECT district, location_id, d, mo, max(precipitation_sum) AS mm
    FROM dtyped GROUP BY ALL HAVING count(precipitation_sum) > 0
)
SELECT district, mo AS month, count(*)::BIGINT AS site_days, count_if(mm >= 1.0)::BIGINT AS rain_days,
       count_if(mm >= 1.0) / count(*) AS rain_day_share
FROM site_days GROUP BY district, mo
