SELECT basket, CAST(date_trunc('month', bar_date) AS DATE) AS month, count(*) AS active_days,
       count(*) FILTER (WHERE complete) AS complete_days, count(*) FILTER (WHERE complete) / count(*) AS share
FROM (SELECT basket, bar_date, count(close) >= max(members) AS complete FROM live_tagged GROUP BY ALL) GROUP BY ALL
