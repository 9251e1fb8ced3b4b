SELECT * FROM tick_days
