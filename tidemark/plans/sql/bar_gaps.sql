SELECT s.symbol, CAST(d AS DATE) AS bar_date FROM (
    SELECT symbol, unnest(generate_series(CAST(min(bar_date) AS TIMESTAMP), CAST(max(bar_date) AS TIMESTAMP), INTERVAL 1 DAY)) AS d
    FROM clean_bars GROUP BY symbol) s
WHERE isodow(d) <= 5
  AND NOT EXISTS (SELECT 1 FROM clean_bars b WHERE b.symbol = s.symbol AND b.bar_date = CAST(s.d AS DATE) AND b.close IS NOT NULL)
