WITH scored AS (
    SELECT CASE WHEN contains(lower(ie), 'pública') THEN 'Pública'
                WHEN contains(lower(ie), 'privada') OR contains(lower(ie), 'rede decisão') THEN 'Privada'
                ELSE 'Outros'
           END AS school_type,
           list_avg([inde_2022, inde_2023, inde_2024]) AS score
    FROM {{typed_panel}}
)
SELECT school_type, count(*) AS n_rows, count(score) AS n_scored, avg(score) AS mean_score,
       stddev_samp(score) AS sd_score
FROM scored
GROUP BY school_type
