SELECT row_id,
       series_id,
       trade_date,
       went_up,
       CASE WHEN trade_date < '2023-01-01' THEN 'old' WHEN trade_date <= '2025-05-31' THEN 'train' ELSE 'test' END
           AS split,
       lag(COLUMNS('^(.*_price|vol.*|var_.*|mm_.*)$'), 1) OVER series AS '\1_t1',
       lag(COLUMNS('^(.*_price|vol.*|var_.*|mm_.*)$'), 2) OVER series AS '\1_t2',
       lag(COLUMNS('^(.*_price|vol.*|var_.*|mm_.*)$'), 3) OVER series AS '\1_t3',
       lag(COLUMNS('^(.*_price|vol.*|var_.*|mm_.*)$'), 4) OVER series AS '\1_t4',
       lag(COLUMNS('^(.*_price|vol.*|var_.*|mm_.*)$'), 5) OVER series AS '\1_t5'
FROM {{clean}}
WINDOW series AS (PARTITION BY series_id ORDER BY row_no)
QUALIFY row_no >= 5
