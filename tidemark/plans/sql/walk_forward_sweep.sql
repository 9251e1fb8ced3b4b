WITH bars AS (
    SELECT symbol, bar_date, close, CAST(round(close * 1000000) AS BIGINT) AS u,
           row_number() OVER (PARTITION BY symbol ORDER BY bar_date) AS rn
    FROM (
        SELECT symbol, bar_date, CASE WHEN l.symbol IS NOT NULL THEN l.close ELSE h.close END AS close
        FROM (SELECT symbol, bar_date, close FROM clean_bars) h
        FULL JOIN (SELECT symbol, bar_date, close FROM live_bars) l USING (symbol, bar_date)
    ) WHERE close > 0
),
means AS (
    SELECT b.symbol, b.rn, n, sum(o.u) AS total, count(*) AS rows_in
    FROM bars b, (VALUES (5), (11), (21), (41), (61), (101)) v(n), bars o
    WHERE o.symbol = b.symbol AND o.rn BETWEEN b.rn - n + 1 AND b.rn
    GROUP BY ALL
),
pairs AS (
    SELECT symbol, rn, f.n AS fast_rows, s.n AS slow_rows, sign(f.total * s.rows_in - s.total * f.rows_in) AS c
    FROM means f JOIN means s USING (symbol, rn) WHERE f.n < 40 AND s.n > 40
),
regimes AS (
    SELECT *, last_value(CASE WHEN rn = 1 AND c = 0 THEN -1 WHEN c <> 0 THEN c END IGNORE NULLS)
              OVER (PARTITION BY symbol, fast_rows, slow_rows ORDER BY rn) AS code
    FROM pairs
),
gains AS (
    SELECT b.symbol, r.fast_rows, r.slow_rows, CAST(year(b.bar_date) AS INTEGER) AS year,
           product(CASE WHEN p.code = 1 THEN b.close / q.close ELSE 1 END) AS gain
    FROM bars b JOIN regimes r ON r.symbol = b.symbol AND r.rn = b.rn
    LEFT JOIN regimes p ON p.symbol = b.symbol AND p.rn = b.rn - 1 AND p.fast_rows = r.fast_rows AND p.slow_rows = r.slow_rows
    LEFT JOIN bars q ON q.symbol = b.symbol AND q.rn = b.rn - 1
    GROUP BY ALL
)
SELECT symbol, year, fast_rows, slow_rows, past_gain, gain
FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, year ORDER BY fast_rows, slow_rows) AS nth
    FROM (
        SELECT g.*, p.gain AS past_gain, max(p.gain) OVER (PARTITION BY g.symbol, g.year) AS best
        FROM gains g JOIN gains p ON p.symbol = g.symbol AND p.fast_rows = g.fast_rows AND p.slow_rows = g.slow_rows AND p.year = g.year - 1
    ) WHERE past_gain >= best * (1 - 1e-9)
) WHERE nth = 1
