SELECT symbol, seq, ts, price, sma_fast, sma_slow, cmp,
       CASE after_code WHEN 1 THEN 'higher' WHEN -1 THEN 'lower' END AS regime,
       CASE WHEN before_code IS NULL THEN 'hold' WHEN before_code = -1 AND after_code = 1 THEN 'buy'
            WHEN before_code = 1 AND after_code = -1 THEN 'sell' ELSE 'hold' END AS action
FROM (
    SELECT *,
           last_value(code IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS after_code,
           last_value(code IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_code
    FROM (SELECT *, CASE WHEN rn = 1 THEN (CASE WHEN cmp = 1 THEN 1 WHEN cmp IN (0, -1) THEN -1 END)
                         ELSE (CASE WHEN cmp <> 0 THEN cmp END) END AS code
          FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts, seq) AS rn FROM (SELECT *,
       CASE WHEN nf > 0 THEN sf / (nf * 1000000.0) END AS sma_fast,
       CASE WHEN ns > 0 THEN ss / (ns * 1000000.0) END AS sma_slow,
       CASE WHEN nf = 0 OR ns = 0 THEN NULL ELSE CAST(sign(sf * ns - ss * nf) AS INTEGER) END AS cmp
FROM (
    SELECT *, price AS close, sum(u) OVER w11 AS sf, count(u) OVER w11 AS nf, sum(u) OVER w41 AS ss, count(u) OVER w41 AS ns
    FROM (SELECT *, CAST(round(price * 1000000) AS BIGINT) AS u FROM clean_ticks)
    WINDOW w11 AS (PARTITION BY symbol ORDER BY ts, seq ROWS BETWEEN 10 PRECEDING AND CURRENT ROW),
           w41 AS (PARTITION BY symbol ORDER BY ts, seq ROWS BETWEEN 40 PRECEDING AND CURRENT ROW)))))
) WHERE rn > 1
