SELECT b.symbol, b.bar_date AS buy_date, b.close AS buy_close, s.bar_date AS sell_date, s.close AS sell_close,
       CASE WHEN b.close IS NOT NULL AND s.close IS NOT NULL AND b.close <> 0 THEN s.close / b.close - 1 END AS ret
FROM (SELECT * FROM decisions WHERE action = 'buy') b
LEFT JOIN LATERAL (SELECT bar_date, close FROM decisions d WHERE d.symbol = b.symbol AND d.action = 'sell' AND d.bar_date > b.bar_date
                   ORDER BY bar_date LIMIT 1) s ON true
