SELECT payload_id, received_at, symbol, bar_date, close, reject_reason FROM decoded
