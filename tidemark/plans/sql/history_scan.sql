SELECT symbol, bar_date, CASE WHEN isnan(close) THEN NULL ELSE close END AS close, fetched_at
FROM daily_bars WHERE symbol IN ('QZV', 'QZW') AND bar_date BETWEEN DATE '2023-01-03' AND DATE '2023-03-04'
