SELECT symbol, CAST(l + INTERVAL (1 + k) DAY AS DATE) AS start_date, CAST(l + INTERVAL (2 + k) DAY AS DATE) AS end_date
FROM (SELECT symbol, max(bar_date) AS l FROM clean_bars GROUP BY symbol), range(600) t(k)
