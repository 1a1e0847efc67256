SELECT *,
       row_number() OVER (PARTITION BY series_id ORDER BY trade_date) - 1 AS day_no,
       count(*) OVER (PARTITION BY series_id) AS n
FROM {{close_days}}
