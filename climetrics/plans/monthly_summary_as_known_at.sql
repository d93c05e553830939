, moments AS (
    -- Every moment at which rows of a site and month arrived.
    SELECT DISTINCT location_id, yr, mo, ingested_at AS k FROM dtyped WHERE yr BETWEEN 2010 AND 2019
),
known AS (
    -- The current row of each site-day at each of those moments.
    SELECT m.location_id, m.yr, m.mo, m.k, t.d, t.temperature_2m_mean AS temperature, t.precipitation_hours AS hours
    FROM moments m JOIN typed t ON t.location_id = m.location_id AND t.yr = m.yr AND t.mo = m.mo AND t.ingested_at <= m.k
    QUALIFY row_number() OVER (PARTITION BY m.location_id, m.yr, m.mo, m.k, t.d
        ORDER BY t.ingested_at DESC, t.temperature_2m_mean DESC NULLS LAST, t.precipitation_hours DESC NULLS LAST) = 1
),
states AS (
    SELECT location_id, yr, mo, k,
           list((d, temperature, hours) ORDER BY d) FILTER (temperature IS NOT NULL AND hours IS NOT NULL) AS state,
           count(*) FILTER (temperature IS NOT NULL AND hours IS NOT NULL) AS site_days,
           sum(hours) FILTER (temperature IS NOT NULL) AS hours,
           avg(temperature) FILTER (hours IS NOT NULL) AS temperature
    FROM known GROUP BY ALL
),
changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY location_id, yr, mo ORDER BY k)
),
periods AS (
    SELECT *, lead(k) OVER (PARTITION BY location_id, yr, mo ORDER BY k) AS known_to FROM changes
)
SELECT location_id, district, yr AS year, mo AS month, k AS known_from, known_to, site_days,
       hours AS total_precipitation_hours, temperature AS mean_temperature
FROM periods JOIN lookup USING (location_id) WHERE site_days > 0
