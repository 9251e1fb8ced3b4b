SELECT symbol, bar_date, action, previous_date FROM (
    SELECT symbol, bar_date, action, lag(action) OVER w AS pa, lag(bar_date) OVER w AS previous_date
    FROM decisions WHERE action IN ('buy', 'sell') WINDOW w AS (PARTITION BY symbol ORDER BY bar_date))
WHERE pa = action
