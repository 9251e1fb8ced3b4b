SELECT source, CAST(timezone('UTC', received_at) AS DATE) AS received_day,
       coalesce(reject_reason, 'accepted') AS outcome, count(*) AS payloads
FROM decoded GROUP BY ALL
