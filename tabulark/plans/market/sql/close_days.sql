SELECT series_id, trade_date, arg_max(close_price, quote_id) AS close_price
FROM market_quotes
WHERE trade_date IS NOT NULL AND isfinite(close_price) AND close_price <> 0
GROUP BY series_id, trade_date
