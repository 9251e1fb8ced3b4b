SELECT bar_date, max(CASE WHEN symbol = 'QZV' THEN close END) AS qzv_price,
       max(CASE WHEN symbol = 'QZW' THEN close END) AS qzw_price
FROM clean_bars WHERE symbol IN ('QZV', 'QZW') GROUP BY bar_date
