WITH labelled AS (
    SELECT *, (lead(close_price) OVER (PARTITION BY series_id ORDER BY trade_date) > close_price)::INT AS next_up
    FROM {{numbered_days}}
    QUALIFY next_up IS NOT NULL
), rolled AS (
    SELECT *,
           coalesce(close_price / lag(close_price) OVER series - 1, 0) AS day_return,
           avg(close_price) OVER (series ROWS 2 PRECEDING) AS last_3,
           avg(close_price) OVER (series ROWS 4 PRECEDING) AS last_5
    FROM labelled
    WINDOW series AS (PARTITION BY series_id ORDER BY trade_date)
)
SELECT series_id,
       trade_date,
       close_price,
       next_up,
       day_return,
       lag(day_return, 1, 0) OVER series AS prior_return,
       if(day_no >= 2, last_3, max(last_3) FILTER (day_no = 2) OVER (PARTITION BY series_id)) AS mean_3,
       if(day_no >= 4, last_5, max(last_5) FILTER (day_no = 4) OVER (PARTITION BY series_id)) AS mean_5,
       if(day_no >= 2, stddev_samp(day_return) OVER (series ROWS 2 PRECEDING), 0) AS volatility_3
FROM rolled
WINDOW series AS (PARTITION BY series_id ORDER BY trade_date)
