SELECT symbol, seq, ts, price, size, venue, received_at FROM unique_ticks
