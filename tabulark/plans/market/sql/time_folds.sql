SELECT series_id, fold, trade_date, if(day_no < n - (6 - fold) * (n // 6), 'train', 'test') AS split
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS fold FROM {{numbered_days}})
WHERE n >= 6 AND day_no < n - (5 - fold) * (n // 6)
