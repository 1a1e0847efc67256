WITH days AS {{numbered_days}}
SELECT series_id, 'head' AS side, (day_no + 1)::INT AS place, trade_date, close_price FROM days WHERE day_no < 10
UNION ALL
SELECT series_id, 'tail', (n - day_no)::INT, trade_date, close_price FROM days WHERE n - day_no <= 30
