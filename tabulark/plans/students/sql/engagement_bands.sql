WITH used AS (FROM {{typed_panel}} WHERE ieg IS NOT NULL AND ipv IS NOT NULL)
SELECT low || '-' || (low + 1) AS band,
       count(ieg) AS n,
       100 * avg(atingiu_pv) AS pct_reached,
       (SELECT median(ieg) FROM used) AS median_ieg,
       (SELECT count(*) FROM used WHERE ieg < (SELECT median(ieg) FROM used) - 1e-12) AS n_below_median
FROM range(10) AS bands (low) LEFT JOIN used ON floor(ieg) = low
GROUP BY low
