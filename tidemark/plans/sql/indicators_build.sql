SELECT * FROM bar_indicators
