SELECT symbol, bar_date, close, sma_fast, sma_slow, cmp FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_date DESC) AS rn FROM bar_indicators) WHERE rn = 1
