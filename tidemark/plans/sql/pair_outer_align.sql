SELECT coalesce(l.bar_date, r.bar_date) AS bar_date, l.close AS left_close, r.close AS right_close
FROM (SELECT * FROM clean_bars WHERE symbol = 'QZV') l FULL JOIN (SELECT * FROM clean_bars WHERE symbol = 'QZW') r USING (bar_date)
