SELECT series_id,
       trade_date,
       day_no,
       if(day_no >= n - 30, 'test', 'train') AS by_last,
       if(day_no < floor(n * 0.7::DOUBLE), 'train', 'test') AS by_fraction,
       CASE WHEN trade_date < '2023-01-01' THEN 'old' WHEN trade_date <= '2025-05-31' THEN 'train' ELSE 'test' END
           AS by_date
FROM {{numbered_days}}
