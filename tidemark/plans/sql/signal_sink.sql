SELECT symbol, bar_date, action FROM decisions WHERE action IN ('buy', 'sell')
