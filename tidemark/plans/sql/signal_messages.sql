SELECT symbol, bar_date,
       CASE WHEN action IN ('buy', 'sell') THEN strftime(bar_date, '%Y-%m-%d') || ' ' || action || ' ' || lower(symbol)
            ELSE 'No trade recommended' END AS message
FROM decisions
