SELECT symbol, bar_date, close, volume, fetched_at FROM clean_bars
