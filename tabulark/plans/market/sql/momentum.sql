-- Expects the table price_days, with day_no counting each series' days from 1.
WITH RECURSIVE averages AS (
    SELECT series_id, day_no, trade_date, last_price, went_up,
           0::DOUBLE AS gain, 0::DOUBLE AS loss, last_price AS fast, last_price AS slow, 0::DOUBLE AS signal
    FROM price_days
    WHERE day_no = 1
    UNION ALL
    SELECT today.series_id, today.day_no, today.trade_date, today.last_price, today.went_up,
           gain + (greatest(today.last_price - averages.last_price, 0) - gain) / 14,
           loss + (greatest(averages.last_price - today.last_price, 0) - loss) / 14,
           fast + (today.last_price - fast) * 2 / 13 AS next_fast,
           slow + (today.last_price - slow) * 2 / 27 AS next_slow,
           if(today.day_no <= 26, next_fast - next_slow, signal + (next_fast - next_slow - signal) / 5)
    FROM averages
    JOIN price_days AS today ON today.series_id = averages.series_id AND today.day_no = averages.day_no + 1
)
SELECT series_id,
       trade_date,
       went_up,
       last_price,
       CASE WHEN day_no >= 14 THEN if(loss = 0, 100, 100 - 100 / (1 + gain / loss)) END AS rsi,
       CASE WHEN day_no >= 26 THEN fast - slow END AS macd,
       CASE WHEN day_no >= 34 THEN signal END AS macd_signal
FROM averages
