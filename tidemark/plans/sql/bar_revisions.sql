SELECT symbol, bar_date,
       count(DISTINCT c) + max(CASE WHEN c IS NULL THEN 1 ELSE 0 END) AS versions,
       arg_max({'v': c}, (-epoch_us(fetched_at), c IS NOT NULL, coalesce(c, 0))).v AS first_close, min(fetched_at) AS first_fetched,
       arg_max({'v': c}, (fetched_at, c IS NOT NULL, coalesce(c, 0))).v AS last_close, max(fetched_at) AS last_fetched
FROM (SELECT *, CASE WHEN isnan(close) THEN NULL ELSE close END AS c FROM daily_bars
      WHERE symbol IS NOT NULL AND bar_date IS NOT NULL)
GROUP BY symbol, bar_date
HAVING count(DISTINCT c) + max(CASE WHEN c IS NULL THEN 1 ELSE 0 END) >= 2
