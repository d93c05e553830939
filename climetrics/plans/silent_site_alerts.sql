WITH arrivals AS (
    SELECT DISTINCT location_id, ingested_at FROM daily_weather
),
gaps AS (
    SELECT location_id, ingested_at AS last_arrival, lead(ingested_at) OVER (PARTITION BY location_id ORDER BY ingested_at) AS resumed_at,
           max(ingested_at) OVER () AS now
    FROM arrivals
)
SELECT location_id, last_arrival, last_arrival + INTERVAL 168 HOURS AS alert_at, resumed_at
FROM gaps WHERE coalesce(resumed_at, now) > last_arrival + INTERVAL 168 HOURS
