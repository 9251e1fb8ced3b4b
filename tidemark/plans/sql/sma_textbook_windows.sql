SELECT symbol, bar_date, close,
       CASE WHEN nf > 0 THEN sf / (nf * 1000000.0) END AS sma_fast,
       CASE WHEN ns > 0 THEN ss / (ns * 1000000.0) END AS sma_slow,
       CASE WHEN nf = 0 OR ns = 0 THEN NULL ELSE CAST(sign(sf * ns - ss * nf) AS INTEGER) END AS cmp
FROM (
    SELECT *, sum(u) OVER w10 AS sf, count(u) OVER w10 AS nf, sum(u) OVER w40 AS ss, count(u) OVER w40 AS ns
    FROM (SELECT symbol, bar_date, close, CAST(round(close * 1000000) AS BIGINT) AS u FROM clean_bars)
    WINDOW w10 AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
           w40 AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 39 PRECEDING AND CURRENT ROW))
