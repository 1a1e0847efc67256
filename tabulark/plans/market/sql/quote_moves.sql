WITH priced AS (
    SELECT *, CASE WHEN isfinite(close_price) THEN nullif(close_price, 0) END AS price FROM {{dated_quotes}}
), returns AS (
    SELECT *, price / lag(price) OVER (PARTITION BY series_id ORDER BY trade_date, quote_id) - 1 AS quote_return
    FROM priced
)
SELECT quote_id,
       series_id,
       row_number() OVER series - 1 AS row_no,
       price - lag(price) OVER series AS difference,
       quote_return,
       CASE WHEN count(price) OVER (series ROWS 4 PRECEDING) = 5
            THEN avg(price) OVER (series ROWS 4 PRECEDING)
       END AS mean_5,
       CASE WHEN count(quote_return) OVER (series ROWS 2 PRECEDING) = 3
            THEN stddev_samp(quote_return) OVER (series ROWS 2 PRECEDING)
       END AS volatility_3
FROM returns
WINDOW series AS (PARTITION BY series_id ORDER BY trade_date, quote_id)
