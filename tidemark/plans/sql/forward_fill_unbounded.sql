SELECT symbol, bar_date,
       last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close
FROM calendar_bars
