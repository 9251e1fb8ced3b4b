SELECT symbol, bar_date, CASE WHEN l.symbol IS NOT NULL THEN l.close ELSE h.close END AS close,
       CASE WHEN l.symbol IS NOT NULL THEN 'live' ELSE 'history' END AS source
FROM (SELECT symbol, bar_date, close FROM clean_bars) h FULL JOIN (SELECT symbol, bar_date, close FROM live_bars) l USING (symbol, bar_date)
