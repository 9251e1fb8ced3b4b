SELECT symbol, bar_date,
       count(DISTINCT close) + max(CASE WHEN close IS NULL THEN 1 ELSE 0 END) AS versions,
       arg_max({'v': close}, (-epoch_us(received_at), payload_id)).v AS first_close, arg_max({'v': close}, (received_at, payload_id)).v AS last_close
FROM (SELECT symbol, bar_date, close, received_at, payload_id FROM accepted)
GROUP BY symbol, bar_date HAVING count(DISTINCT close) + max(CASE WHEN close IS NULL THEN 1 ELSE 0 END) >= 2
