WITH panel AS {{typed_panel}}
SELECT fase,
       count(*) AS n_students,
       avg(sd_score) AS volatility,
       row_number() OVER (ORDER BY round(avg(sd_score), 9) DESC, fase)::INT AS place,
       (SELECT avg(inde_2022) FROM panel) AS mean_2022,
       (SELECT avg(inde_2023) FROM panel) AS mean_2023,
       (SELECT avg(inde_2024) FROM panel) AS mean_2024
FROM {{scores_wide}}
WHERE sd_score IS NOT NULL
GROUP BY fase
