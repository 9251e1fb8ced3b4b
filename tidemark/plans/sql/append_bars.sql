SELECT symbol, bar_date, close, 'history' AS origin FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_date DESC) AS rn FROM clean_bars
    WHERE bar_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31') WHERE rn <= 40
UNION ALL
SELECT symbol, bar_date, close, 'live' FROM accepted
