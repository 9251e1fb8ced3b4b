SELECT arg_min(payload_id, (received_at, payload_id)) AS first_payload_id, count(*) AS copies,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM feed_payloads WHERE payload IS NOT NULL GROUP BY payload HAVING count(*) >= 2
