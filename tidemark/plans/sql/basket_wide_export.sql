SELECT coalesce(i.basket, b.symbol) AS basket, b.bar_date, map_from_entries(list((b.symbol, b.close))) AS prices
FROM clean_bars b LEFT JOIN instruments i USING (symbol) GROUP BY ALL
