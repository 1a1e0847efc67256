WITH used AS (
    SELECT centre_id, ieg, median(ieg) OVER (PARTITION BY centre_id) AS q2
    FROM {{typed_panel}}
    WHERE centre_id IS NOT NULL AND ieg IS NOT NULL
)
SELECT centre_id, count(*) AS n, quantile_cont(ieg, 0.25) AS q1, q2, quantile_cont(ieg, 0.75) AS q3,
       count(*) FILTER (ieg < q2 - 1e-12) AS n_below
FROM used
GROUP BY centre_id, q2
