WITH hist_end AS (SELECT symbol, max(bar_date) AS hist_last FROM job_history GROUP BY symbol),
live_seen AS (
    SELECT a.*, h.hist_last,
           max(a.bar_date) OVER (PARTITION BY a.symbol ORDER BY a.received_at, a.payload_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
    FROM accepted a LEFT JOIN hist_end h USING (symbol)
    WHERE a.bar_date BETWEEN DATE '2024-01-01' AND DATE '2025-08-22'
),
live_marked AS (
    SELECT *, greatest(coalesce(prev_max, hist_last), coalesce(hist_last, prev_max)) AS last_taken
    FROM live_seen
),
taken AS (SELECT symbol, bar_date, close FROM live_marked WHERE last_taken IS NULL OR bar_date > last_taken),
rows_all AS (
    SELECT symbol, bar_date, close, true AS hist FROM job_history
    UNION ALL SELECT symbol, bar_date, close, false FROM taken
),
sums AS (
    SELECT *, sum(u) OVER w11 AS sf, count(u) OVER w11 AS nf, sum(u) OVER w41 AS ss, count(u) OVER w41 AS ns,
           lead(hist) OVER w AS next_hist
    FROM (SELECT *, CAST(round(close * 1000000) AS BIGINT) AS u FROM rows_all)
    WINDOW w AS (PARTITION BY symbol ORDER BY bar_date),
           w11 AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 10 PRECEDING AND CURRENT ROW),
           w41 AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 40 PRECEDING AND CURRENT ROW)
),
coded AS (
    SELECT *,
           CASE WHEN nf > 0 THEN sf / (nf * 1000000.0) END AS sma_fast,
           CASE WHEN ns > 0 THEN ss / (ns * 1000000.0) END AS sma_slow,
           CASE WHEN nf = 0 OR ns = 0 THEN NULL ELSE CAST(sign(sf * ns - ss * nf) AS INTEGER) END AS cmp
    FROM sums
),
decided AS (
    SELECT *,
           last_value(code IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS after_code,
           last_value(code IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_code
    FROM (SELECT *, CASE WHEN hist AND coalesce(NOT next_hist, true) THEN (CASE WHEN cmp = 1 THEN 1 WHEN cmp IN (0, -1) THEN -1 END)
                         WHEN NOT hist THEN (CASE WHEN cmp <> 0 THEN cmp END) END AS code FROM coded)
),
stream_decisions AS (
    SELECT symbol, bar_date, close, sma_fast, sma_slow, cmp,
           CASE after_code WHEN 1 THEN 'higher' WHEN -1 THEN 'lower' END AS regime,
           CASE WHEN before_code IS NULL THEN 'hold' WHEN before_code = -1 AND after_code = 1 THEN 'buy'
                WHEN before_code = 1 AND after_code = -1 THEN 'sell' ELSE 'hold' END AS action
    FROM decided WHERE NOT hist
)
SELECT payload_id, symbol, bar_date, close, received_at, last_taken AS last_taken_date
FROM live_marked WHERE last_taken IS NOT NULL AND bar_date <= last_taken
