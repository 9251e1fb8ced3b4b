SELECT * FROM decisions WHERE symbol IN ('QZV', 'FYYB')
