SELECT symbol, bar_date, held, CASE WHEN priced THEN equity END AS equity,
       CASE WHEN priced THEN close / first_close END AS hold_equity,
       CASE WHEN priced THEN equity / max(equity) OVER w END AS of_peak
FROM (
    SELECT *, product(CASE WHEN priced AND held_before THEN close / close_before ELSE 1 END) OVER w AS equity
    FROM (
        SELECT *, coalesce(lag(held) OVER w, false) AS held_before, lag(close) OVER w AS close_before,
               first_value(close) OVER w AS first_close, bool_and(close > 0) OVER w AS priced
        FROM (
            SELECT symbol, bar_date, close,
                   coalesce(last_value(CASE action WHEN 'buy' THEN true WHEN 'sell' THEN false END IGNORE NULLS) OVER w, false) AS held
            FROM decisions WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)
        ) WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)
    ) WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)
) WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)
