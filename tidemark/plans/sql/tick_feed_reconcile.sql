SELECT t.symbol, t.bar_date, t.close AS tick_close, l.close AS feed_close, t.close - l.close AS diff
FROM tick_days t JOIN live_bars l USING (symbol, bar_date)
