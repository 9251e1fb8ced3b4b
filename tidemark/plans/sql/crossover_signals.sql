SELECT symbol, bar_date, close, sma_fast, sma_slow, cmp,
       CASE after_code WHEN 1 THEN 'higher' WHEN -1 THEN 'lower' END AS regime,
       CASE WHEN before_code IS NULL THEN 'hold' WHEN before_code = -1 AND after_code = 1 THEN 'buy'
            WHEN before_code = 1 AND after_code = -1 THEN 'sell' ELSE 'hold' END AS action
FROM (
    SELECT *,
           last_value(code IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS after_code,
           last_value(code IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_code
    FROM (SELECT *, CASE WHEN rn = 1 THEN (CASE WHEN cmp = 1 THEN 1 WHEN cmp IN (0, -1) THEN -1 END)
                         ELSE (CASE WHEN cmp <> 0 THEN cmp END) END AS code
          FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_date) AS rn FROM bar_indicators))
) WHERE rn > 1
