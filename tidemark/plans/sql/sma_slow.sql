SELECT symbol, bar_date,
       avg(close) OVER (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 40 PRECEDING AND CURRENT ROW) AS sma_slow
FROM filled
