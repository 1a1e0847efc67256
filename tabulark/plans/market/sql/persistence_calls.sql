SELECT series_id,
       trade_date AS call_date,
       lead(trade_date) OVER series AS outcome_date,
       lead(close_price) OVER series AS outcome_close,
       close_price > lag(close_price) OVER series AS said_up,
       lead(close_price) OVER series > close_price AS was_up
FROM {{close_days}}
WINDOW series AS (PARTITION BY series_id ORDER BY trade_date)
QUALIFY said_up IS NOT NULL AND was_up IS NOT NULL
