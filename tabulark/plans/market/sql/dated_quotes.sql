SELECT DISTINCT quote_id, series_id, trade_date, close_price, last_price
FROM market_quotes
WHERE trade_date IS NOT NULL
