SELECT symbol, bar_date, close, received_at FROM (
    SELECT *, max(bar_date) OVER (PARTITION BY symbol ORDER BY received_at, payload_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
    FROM accepted)
WHERE prev_max IS NULL OR bar_date > prev_max
