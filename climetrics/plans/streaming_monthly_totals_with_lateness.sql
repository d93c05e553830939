, flagged AS (
    SELECT *, epoch_us(ingested_at) < epoch_us((date_trunc('month', d) + INTERVAL 1 MONTH + INTERVAL 7 DAY)::TIMESTAMP) AS on_time
    FROM typed
)
SELECT location_id, yr AS year, mo AS month, count_if(on_time)::BIGINT AS on_time_rows,
       sum(CASE WHEN on_time THEN precipitation_sum END) AS total_precipitation_mm,
       count_if(NOT on_time)::BIGINT AS late_rows
FROM flagged GROUP BY location_id, yr, mo
