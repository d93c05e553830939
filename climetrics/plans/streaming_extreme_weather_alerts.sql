SELECT location_id, d AS record_date, alert_at, precipitation_sum, wind_gusts_10m_max FROM (
    SELECT location_id, d, ingested_at AS alert_at, precipitation_sum, wind_gusts_10m_max,
           row_number() OVER (PARTITION BY location_id, d ORDER BY ingested_at, precipitation_sum DESC, wind_gusts_10m_max DESC) AS rn
    FROM typed WHERE precipitation_sum > 30 AND wind_gusts_10m_max > 50
) WHERE rn = 1
