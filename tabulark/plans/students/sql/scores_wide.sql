WITH wide AS (
    SELECT ra, fase, avg(inde_2022) AS score_2022, avg(inde_2023) AS score_2023, avg(inde_2024) AS score_2024
    FROM {{typed_panel}}
    WHERE ra IS NOT NULL AND fase IS NOT NULL
    GROUP BY ra, fase
)
SELECT *,
       list_count([score_2022, score_2023, score_2024])::INT AS n_years,
       list_avg([score_2022, score_2023, score_2024]) AS mean_score,
       list_stddev_samp([score_2022, score_2023, score_2024]) AS sd_score
FROM wide
WHERE n_years > 0
