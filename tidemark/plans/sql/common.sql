-- Shared definitions of the reference SQL (DuckDB) over the raw tables
-- instruments, daily_bars, feed_payloads and quote_ticks.
clean_bars AS (
    SELECT symbol, bar_date, close, volume, fetched_at FROM (
        SELECT symbol, bar_date, c AS close, volume, fetched_at,
               row_number() OVER (PARTITION BY symbol, bar_date
                                  ORDER BY fetched_at DESC, c DESC NULLS LAST, volume DESC NULLS LAST) AS rn
        FROM (SELECT *, CASE WHEN isnan(close) THEN NULL ELSE close END AS c FROM daily_bars
              WHERE symbol IS NOT NULL AND bar_date IS NOT NULL)
    ) WHERE rn = 1
),
baskets AS (
    SELECT symbol, coalesce(basket, symbol) AS basket FROM instruments
),
basket_sizes AS (
    SELECT basket, count(*) AS members FROM baskets GROUP BY basket
),
payload_json AS (
    SELECT payload_id, received_at, source, payload,
           CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS j
    FROM feed_payloads
),
payload_fields AS (
    SELECT *,
           json_type(j, '$.symbol') AS sym_type, j ->> '$.symbol' AS sym_raw,
           json_type(j, '$.date') AS date_type, j ->> '$.date' AS date_raw,
           json_type(j, '$.close') AS close_type, j ->> '$.close' AS close_raw
    FROM payload_json
),
payload_checks AS (
    SELECT *,
           regexp_replace(sym_raw, '^\s+|\s+$', '', 'g') AS sym_trim,
           CASE WHEN date_type = 'VARCHAR' AND regexp_full_match(date_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(date_raw, '%Y-%m-%d') AS DATE) END AS parsed_date,
           coalesce(close_type IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false) AS close_number,
           coalesce(close_type = 'VARCHAR'
                    AND (regexp_full_match(close_raw, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                         OR close_raw = 'NaN'), false) AS close_text
    FROM payload_fields
),
decoded AS (
    SELECT payload_id, received_at, source, payload, reject_reason,
           CASE WHEN reject_reason IS NULL THEN sym_trim END AS symbol,
           CASE WHEN reject_reason IS NULL THEN parsed_date END AS bar_date,
           CASE WHEN reject_reason IS NULL AND (close_number OR close_text) AND close_raw <> 'NaN'
                THEN CAST(close_raw AS DOUBLE) END AS close
    FROM (
        SELECT *,
               CASE WHEN j IS NULL THEN 'malformed'
                    WHEN sym_type IS DISTINCT FROM 'VARCHAR' OR length(sym_trim) = 0 THEN 'missing_symbol'
                    WHEN parsed_date IS NULL THEN 'bad_time'
                    WHEN NOT (close_type IS NULL OR close_type = 'NULL' OR close_number OR close_text) THEN 'bad_price'
               END AS reject_reason
        FROM payload_checks
    )
),
accepted AS (
    SELECT payload_id, received_at, source, symbol, bar_date, close FROM decoded WHERE reject_reason IS NULL
),
live_bars AS (
    SELECT symbol, bar_date, close, received_at, payload_id FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, bar_date ORDER BY received_at DESC, payload_id DESC) AS rn
        FROM accepted
    ) WHERE rn = 1
),
unique_ticks AS (
    SELECT symbol, seq, ts, price, size, venue, received_at, copies FROM (
        SELECT *,
               row_number() OVER (PARTITION BY symbol, seq
                                  ORDER BY received_at, ts DESC, price DESC NULLS LAST, size DESC NULLS LAST,
                                           venue DESC NULLS LAST) AS rn,
               count(*) OVER (PARTITION BY symbol, seq) AS copies
        FROM quote_ticks
    ) WHERE rn = 1
),
clean_ticks AS (
    SELECT symbol, seq, ts, price FROM (
        SELECT *,
               row_number() OVER (PARTITION BY symbol, seq
                                  ORDER BY received_at, ts DESC, price DESC NULLS LAST, size DESC NULLS LAST,
                                           venue DESC NULLS LAST) AS rn
        FROM quote_ticks WHERE price IS NOT NULL
    ) WHERE rn = 1
),
tick_days AS (
    SELECT symbol, CAST(timezone('UTC', ts) AS DATE) AS bar_date,
           arg_max(price, (epoch_us(ts), seq)) AS close, count(*) AS ticks
    FROM clean_ticks GROUP BY ALL
),
history_range AS (
    SELECT * FROM clean_bars WHERE bar_date BETWEEN DATE '2023-10-01' AND DATE '2023-12-31'
),
calendar AS (
    SELECT symbol, CAST(d AS DATE) AS bar_date FROM (
        SELECT s.symbol, unnest(generate_series(CAST(DATE '2023-10-01' AS TIMESTAMP), CAST(e.end_d AS TIMESTAMP),
                                                INTERVAL 1 DAY)) AS d
        FROM (SELECT DISTINCT h.symbol, coalesce(i.basket, h.symbol) AS basket
              FROM history_range h LEFT JOIN instruments i USING (symbol)) s
        JOIN (SELECT coalesce(i.basket, h.symbol) AS basket, max(h.bar_date) AS end_d
              FROM history_range h LEFT JOIN instruments i USING (symbol) GROUP BY 1) e USING (basket)
        WHERE e.end_d >= DATE '2023-10-01'
    )
),
calendar_bars AS (
    SELECT c.symbol, c.bar_date, b.close FROM calendar c LEFT JOIN clean_bars b USING (symbol, bar_date)
),
filled AS (
    SELECT symbol, bar_date,
           coalesce(close, lag(close) OVER (PARTITION BY symbol ORDER BY bar_date)) AS close
    FROM calendar_bars
),
job_history_bars AS (
    SELECT symbol, bar_date, close FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_date DESC) AS rn FROM history_range
    ) WHERE rn <= 40
),
job_calendar AS (
    SELECT symbol, CAST(d AS DATE) AS bar_date FROM (
        SELECT s.symbol, unnest(generate_series(CAST(DATE '2023-10-01' AS TIMESTAMP), CAST(e.end_d AS TIMESTAMP),
                                                INTERVAL 1 DAY)) AS d
        FROM (SELECT DISTINCT h.symbol, coalesce(i.basket, h.symbol) AS basket
              FROM job_history_bars h LEFT JOIN instruments i USING (symbol)) s
        JOIN (SELECT coalesce(i.basket, h.symbol) AS basket, max(h.bar_date) AS end_d
              FROM job_history_bars h LEFT JOIN instruments i USING (symbol) GROUP BY 1) e USING (basket)
        WHERE e.end_d >= DATE '2023-10-01'
    )
),
job_history AS (
    SELECT symbol, bar_date,
           coalesce(close, lag(close) OVER (PARTITION BY symbol ORDER BY bar_date)) AS close
    FROM (SELECT c.symbol, c.bar_date, h.close FROM job_calendar c LEFT JOIN job_history_bars h USING (symbol, bar_date))
),
live_tagged AS (
    SELECT l.symbol, coalesce(b.basket, l.symbol) AS basket, coalesce(z.members, 1) AS members, l.bar_date, l.close
    FROM live_bars l LEFT JOIN baskets b USING (symbol) LEFT JOIN basket_sizes z ON z.basket = b.basket
),
complete_live AS (
    SELECT t.symbol, t.basket, t.bar_date, t.close FROM live_tagged t
    JOIN (SELECT basket, bar_date FROM live_tagged GROUP BY ALL HAVING count(close) >= max(members)) k
    USING (basket, bar_date)
),
job_rows AS (
    SELECT symbol, bar_date, close, true AS hist FROM job_history
    UNION ALL
    SELECT symbol, bar_date, close, false FROM complete_live
    WHERE bar_date BETWEEN DATE '2024-01-01' AND DATE '2025-08-22'
),
job_sums AS (
    SELECT *,
           sum(u) OVER w11 AS sf, count(u) OVER w11 AS nf, sum(u) OVER w41 AS ss, count(u) OVER w41 AS ns,
           lead(hist) OVER w AS next_hist
    FROM (SELECT *, CAST(round(close * 1000000) AS BIGINT) AS u FROM job_rows)
    WINDOW w AS (PARTITION BY symbol ORDER BY bar_date),
           w11 AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 10 PRECEDING AND CURRENT ROW),
           w41 AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 40 PRECEDING AND CURRENT ROW)
),
job_coded AS (
    SELECT *,
           CASE WHEN nf > 0 THEN sf / (nf * 1000000.0) END AS sma_fast,
           CASE WHEN ns > 0 THEN ss / (ns * 1000000.0) END AS sma_slow,
           CASE WHEN nf = 0 OR ns = 0 THEN NULL ELSE CAST(sign(sf * ns - ss * nf) AS INTEGER) END AS cmp
    FROM job_sums
),
job_decided AS (
    SELECT *,
           last_value(code IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY bar_date
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS after_code,
           last_value(code IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY bar_date
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_code
    FROM (SELECT *,
                 CASE WHEN hist AND coalesce(NOT next_hist, true) THEN (CASE WHEN cmp = 1 THEN 1 WHEN cmp IN (0, -1) THEN -1 END)
                      WHEN NOT hist THEN (CASE WHEN cmp <> 0 THEN cmp END) END AS code
          FROM job_coded)
),
decisions AS (
    SELECT symbol, bar_date, close, sma_fast, sma_slow, cmp,
           CASE after_code WHEN 1 THEN 'higher' WHEN -1 THEN 'lower' END AS regime,
           CASE WHEN before_code IS NULL THEN 'hold'
                WHEN before_code = -1 AND after_code = 1 THEN 'buy'
                WHEN before_code = 1 AND after_code = -1 THEN 'sell'
                ELSE 'hold' END AS action
    FROM job_decided WHERE NOT hist
),
seed AS (
    SELECT symbol, bar_date, CASE WHEN cmp = 1 THEN 'higher' WHEN cmp IN (0, -1) THEN 'lower' END AS regime
    FROM job_coded WHERE hist AND coalesce(NOT next_hist, true)
),
bar_indicators AS (
    SELECT symbol, bar_date, close,
           CASE WHEN nf > 0 THEN sf / (nf * 1000000.0) END AS sma_fast,
           CASE WHEN ns > 0 THEN ss / (ns * 1000000.0) END AS sma_slow,
           CASE WHEN nf = 0 OR ns = 0 THEN NULL ELSE CAST(sign(sf * ns - ss * nf) AS INTEGER) END AS cmp
    FROM (
        SELECT *, sum(u) OVER w11 AS sf, count(u) OVER w11 AS nf, sum(u) OVER w41 AS ss, count(u) OVER w41 AS ns
        FROM (SELECT symbol, bar_date, close, CAST(round(close * 1000000) AS BIGINT) AS u FROM clean_bars)
        WINDOW w11 AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 10 PRECEDING AND CURRENT ROW),
               w41 AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 40 PRECEDING AND CURRENT ROW)
    )
)
