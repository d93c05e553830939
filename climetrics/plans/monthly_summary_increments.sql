, days AS (
    SELECT DISTINCT location_id, yr, mo, ingested_at::DATE AS arrival_date FROM dtyped WHERE yr BETWEEN 2010 AND 2019
),
known AS (
    -- The current row of each site-day at the end of each arrival day.
    SELECT m.location_id, m.yr, m.mo, m.arrival_date, t.d, t.temperature_2m_mean AS temperature, t.precipitation_hours AS hours
    FROM days m JOIN typed t ON t.location_id = m.location_id AND t.yr = m.yr AND t.mo = m.mo AND t.ingested_at::DATE <= m.arrival_date
    QUALIFY row_number() OVER (PARTITION BY m.location_id, m.yr, m.mo, m.arrival_date, t.d
        ORDER BY t.ingested_at DESC, t.temperature_2m_mean DESC NULLS LAST, t.precipitation_hours DESC NULLS LAST) = 1
),
states AS (
    SELECT location_id, yr, mo, arrival_date,
           list((d, temperature, hours) ORDER BY d) FILTER (temperature IS NOT NULL AND hours IS NOT NULL) AS state,
           count(*) FILTER (temperature IS NOT NULL AND hours IS NOT NULL) AS n,
           coalesce(sum(hours) FILTER (temperature IS NOT NULL), 0) AS hours,
           coalesce(sum(temperature) FILTER (hours IS NOT NULL), 0) AS temperatures
    FROM known GROUP BY ALL
)
SELECT arrival_date, location_id, yr AS year, mo AS month,
       n - lag(n, 1, 0) OVER w AS site_days_change,
       round(hours - lag(hours, 1, 0) OVER w, 6) AS precipitation_hours_change,
       round(temperatures - lag(temperatures, 1, 0) OVER w, 6) AS temperature_sum_change
FROM states
WINDOW w AS (PARTITION BY location_id, yr, mo ORDER BY arrival_date)
QUALIFY state IS DISTINCT FROM lag(state) OVER w
