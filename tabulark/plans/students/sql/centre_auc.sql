WITH ranked AS (
    SELECT centre_id,
           atingiu_pv,
           rank() OVER (PARTITION BY centre_id ORDER BY ipv) + (count(*) OVER (PARTITION BY centre_id, ipv) - 1) / 2
               AS mean_rank
    FROM {{typed_panel}}
    WHERE centre_id IS NOT NULL AND ipv IS NOT NULL AND atingiu_pv IN (0, 1)
)
SELECT centre_id,
       count(*) FILTER (atingiu_pv = 1) AS n_positive,
       count(*) FILTER (atingiu_pv = 0) AS n_negative,
       (avg(mean_rank) FILTER (atingiu_pv = 1) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS auc
FROM ranked
GROUP BY centre_id
