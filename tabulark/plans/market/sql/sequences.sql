WITH price_days AS MATERIALIZED (
    SELECT series_id,
           trade_date,
           row_number() OVER (PARTITION BY series_id ORDER BY trade_date) AS day_no,
           arg_max(last_price, quote_id) AS last_price,
           arg_max(went_up, quote_id) AS went_up
    FROM market_quotes
    WHERE trade_date IS NOT NULL AND isfinite(last_price) AND last_price <> 0 AND went_up IN (0, 1)
    GROUP BY series_id, trade_date
), marked AS (
    SELECT *, if(row_number() OVER (PARTITION BY series_id ORDER BY trade_date DESC) <= 30, 'test', 'train') AS split
    FROM {{momentum}}
    WHERE macd_signal IS NOT NULL
), long AS (
    SELECT series_id, trade_date, split, went_up,
           unnest([1, 2, 3, 4]) AS feature, unnest([last_price, rsi, macd, macd_signal]) AS x
    FROM marked
), ranges AS (
    SELECT series_id, feature, min(x) AS low, max(x) - min(x) AS extent FROM long WHERE split = 'train' GROUP BY ALL
), scaled AS (
    SELECT series_id, trade_date, split, went_up, list((x - low) / if(extent < 1e-9, 1, extent) ORDER BY feature) AS day
    FROM long JOIN ranges USING (series_id, feature)
    GROUP BY ALL
)
SELECT * EXCLUDE (day),
       list(day) OVER (PARTITION BY series_id, split ORDER BY trade_date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
           AS inputs
FROM scaled
QUALIFY len(inputs) = 10
