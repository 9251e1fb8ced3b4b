SELECT * FROM (SELECT symbol, make_timestamp(CAST(floor(epoch_us(ts) / 300000000) AS BIGINT) * 300000000) AS interval_start,
        arg_max(price, (epoch_us(ts), seq)) AS close, count(*) AS ticks FROM clean_ticks GROUP BY ALL)
