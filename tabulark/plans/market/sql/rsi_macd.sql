WITH price_days AS MATERIALIZED (
    SELECT series_id,
           trade_date,
           row_number() OVER (PARTITION BY series_id ORDER BY trade_date) AS day_no,
           arg_max(last_price, quote_id) AS last_price,
           arg_max(went_up, quote_id) AS went_up
    FROM market_quotes
    WHERE trade_date IS NOT NULL AND isfinite(last_price) AND last_price <> 0
    GROUP BY series_id, trade_date
)
SELECT * EXCLUDE (went_up) FROM {{momentum}}
