SELECT * FROM unique_ticks
