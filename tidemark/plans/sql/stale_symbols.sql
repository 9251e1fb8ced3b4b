SELECT i.symbol, l.latest_date, CAST(DATE '2023-12-31' - l.latest_date AS INTEGER) AS days_stale
FROM instruments i LEFT JOIN (SELECT symbol, max(bar_date) AS latest_date FROM clean_bars
                              WHERE bar_date <= DATE '2023-12-31' GROUP BY symbol) l USING (symbol)
WHERE l.latest_date IS NULL OR DATE '2023-12-31' - l.latest_date > 5
