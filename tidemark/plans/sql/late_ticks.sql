SELECT symbol, CAST(timezone('UTC', ts) AS DATE) AS tick_day, count(*) AS ticks,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 300000000) AS late,
       max(epoch_us(received_at) - epoch_us(ts)) AS max_delay_us
FROM unique_ticks GROUP BY ALL
