WITH RECURSIVE missing AS (
    SELECT symbol, day FROM (
        SELECT symbol, CAST(unnest(generate_series(CAST(greatest(DATE '2019-01-01', listed_on) AS TIMESTAMP),
                                                   TIMESTAMP '2025-08-22', INTERVAL 1 DAY)) AS DATE) AS day
        FROM instruments
    ) d WHERE isodow(day) < 6 AND NOT EXISTS (
        SELECT 1 FROM (SELECT symbol, bar_date, close FROM live_bars
                       UNION ALL SELECT c.symbol, c.bar_date, c.close FROM clean_bars c
                       ANTI JOIN live_bars l ON l.symbol = c.symbol AND l.bar_date = c.bar_date) b
        WHERE b.symbol = d.symbol AND b.bar_date = d.day AND b.close IS NOT NULL)
),
requests AS (
    SELECT symbol, min(day) AS start_date FROM missing GROUP BY symbol
    UNION ALL
    SELECT r.symbol, (SELECT min(day) FROM missing m WHERE m.symbol = r.symbol AND m.day >= r.start_date + 40)
    FROM requests r WHERE r.start_date IS NOT NULL
)
SELECT r.symbol, r.start_date, max(m.day) AS end_date, count(*) AS missing_days
FROM requests r JOIN missing m ON m.symbol = r.symbol AND m.day BETWEEN r.start_date AND r.start_date + 39
GROUP BY ALL
