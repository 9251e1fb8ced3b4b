SELECT symbol, fast_rows, slow_rows,
       count(*) FILTER (WHERE rn > 1 AND before_code = -1 AND after_code = 1) AS buys,
       count(*) FILTER (WHERE rn > 1 AND before_code = 1 AND after_code = -1) AS sells
FROM (
    SELECT *,
           last_value(code IGNORE NULLS) OVER (PARTITION BY symbol, fast_rows, slow_rows ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS after_code,
           last_value(code IGNORE NULLS) OVER (PARTITION BY symbol, fast_rows, slow_rows ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_code
    FROM (
        SELECT symbol, ts, seq, rn, f AS fast_rows, s AS slow_rows,
               CASE WHEN rn = 1 THEN (CASE WHEN c = 1 THEN 1 WHEN c IN (0, -1) THEN -1 END) ELSE (CASE WHEN c <> 0 THEN c END) END AS code
        FROM (
            SELECT symbol, ts, seq, rn, f, s,
                   CASE WHEN nf = 0 OR ns = 0 THEN NULL ELSE sign(sf * ns - ss * nf) END AS c
            FROM (
                SELECT symbol, ts, seq, rn, f, s,
                       CASE f WHEN 5 THEN s5 WHEN 11 THEN s11 ELSE s21 END AS sf, CASE f WHEN 5 THEN n5 WHEN 11 THEN n11 ELSE n21 END AS nf,
                       CASE s WHEN 41 THEN s41 WHEN 61 THEN s61 ELSE s101 END AS ss, CASE s WHEN 41 THEN n41 WHEN 61 THEN n61 ELSE n101 END AS ns
                FROM (
                    SELECT symbol, ts, seq, row_number() OVER w AS rn,
                           sum(u) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s5, count(u) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS n5,
                           sum(u) OVER (w ROWS BETWEEN 10 PRECEDING AND CURRENT ROW) AS s11, count(u) OVER (w ROWS BETWEEN 10 PRECEDING AND CURRENT ROW) AS n11,
                           sum(u) OVER (w ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) AS s21, count(u) OVER (w ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) AS n21,
                           sum(u) OVER (w ROWS BETWEEN 40 PRECEDING AND CURRENT ROW) AS s41, count(u) OVER (w ROWS BETWEEN 40 PRECEDING AND CURRENT ROW) AS n41,
                           sum(u) OVER (w ROWS BETWEEN 60 PRECEDING AND CURRENT ROW) AS s61, count(u) OVER (w ROWS BETWEEN 60 PRECEDING AND CURRENT ROW) AS n61,
                           sum(u) OVER (w ROWS BETWEEN 100 PRECEDING AND CURRENT ROW) AS s101, count(u) OVER (w ROWS BETWEEN 100 PRECEDING AND CURRENT ROW) AS n101
                    FROM (SELECT symbol, ts, seq, CAST(round(price * 1000000) AS BIGINT) AS u FROM clean_ticks)
                    WINDOW w AS (PARTITION BY symbol ORDER BY ts, seq)
                ), (VALUES (5), (11), (21)) fv(f), (VALUES (41), (61), (101)) sv(s)
            )
        )
    )
) GROUP BY ALL
