SELECT s.symbol, d.bar_date, b.close
FROM (SELECT DISTINCT bar_date FROM clean_bars WHERE symbol IN ('QZV', 'QZW')) d
CROSS JOIN (VALUES ('QZV'), ('QZW')) s(symbol)
LEFT JOIN clean_bars b ON b.symbol = s.symbol AND b.bar_date = d.bar_date
