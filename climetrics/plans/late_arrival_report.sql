SELECT location_id, yr AS year, count(*)::BIGINT AS row_count,
       count_if(epoch_us(ingested_at) - epoch_us(d::TIMESTAMP) > 172800000000)::BIGINT AS late_rows,
       floor(max(epoch_us(ingested_at) - epoch_us(d::TIMESTAMP)) / 86400000000)::BIGINT AS max_delay_days
FROM typed GROUP BY location_id, yr
