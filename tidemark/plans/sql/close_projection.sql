SELECT symbol, bar_date, CASE WHEN isnan(close) THEN NULL ELSE close END AS close FROM daily_bars
