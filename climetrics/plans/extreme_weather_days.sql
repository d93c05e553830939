, site_days AS (
    SELECT district, location_id, d,
           bool_or(coalesce(precipitation_sum > 30 AND wind_gusts_10m_max > 50, false)) AS extreme
    FROM dtyped GROUP BY ALL
)
SELECT district, count_if(extreme)::BIGINT AS extreme_days FROM site_days GROUP BY district
