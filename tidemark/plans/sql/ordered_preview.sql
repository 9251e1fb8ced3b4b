SELECT symbol, bar_date, close FROM clean_bars ORDER BY bar_date, symbol COLLATE C LIMIT 10
