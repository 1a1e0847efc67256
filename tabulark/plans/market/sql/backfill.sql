WITH given AS (
    SELECT quote_id, series_id, trade_date,
           CASE WHEN isfinite(close_price) THEN close_price END AS given_close,
           CASE WHEN isfinite(last_price) THEN last_price END AS given_last
    FROM {{dated_quotes}}
), filled AS (
    SELECT *,
           first_value(given_close IGNORE NULLS) OVER onward AS close_price,
           first_value(given_last IGNORE NULLS) OVER onward AS last_price
    FROM given
    WINDOW onward AS (
        PARTITION BY series_id ORDER BY trade_date, quote_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
    )
)
SELECT * EXCLUDE (given_close, given_last),
       (given_close IS DISTINCT FROM close_price)::INT + (given_last IS DISTINCT FROM last_price)::INT AS n_filled
FROM filled
