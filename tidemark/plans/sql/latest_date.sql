SELECT coalesce(i.basket, b.symbol) AS basket, max(b.bar_date) AS latest_date
FROM clean_bars b LEFT JOIN instruments i USING (symbol) GROUP BY 1
