WITH RECURSIVE quotes AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY trade_date, quote_id) AS quote_no
    FROM {{dated_quotes}}
    WHERE isfinite(last_price) AND last_price <> 0
), averages AS (
    SELECT series_id, quote_no, last_price AS fast, last_price AS slow FROM quotes WHERE quote_no = 1
    UNION ALL
    SELECT quotes.series_id, quotes.quote_no, fast + (last_price - fast) * 2 / 13, slow + (last_price - slow) * 2 / 27
    FROM averages JOIN quotes ON quotes.series_id = averages.series_id AND quotes.quote_no = averages.quote_no + 1
)
SELECT quote_id,
       series_id,
       trade_date,
       CASE WHEN quote_no >= 12 THEN fast END AS ema_12,
       CASE WHEN quote_no >= 26 THEN slow END AS ema_26
FROM averages JOIN quotes USING (series_id, quote_no)
