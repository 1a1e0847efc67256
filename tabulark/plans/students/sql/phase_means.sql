WITH groups AS (
    SELECT fase::DOUBLE AS phase,
           [count(inde_2022), count(inde_2023)] AS counts,
           [avg(inde_2022), avg(inde_2023)] AS means,
           avg(list_avg([inde_2022, inde_2023, inde_2024])) AS mean_overall
    FROM {{typed_panel}}
    WHERE regexp_full_match(fase, ' *[+-]?\d+(\.\d+)? *')
    GROUP BY phase
), years AS (
    SELECT phase, unnest([2022, 2023]) AS year, unnest(counts) AS n, unnest(means) AS mean_score, mean_overall
    FROM groups
)
SELECT phase, year, n, mean_score, avg(mean_score) OVER (PARTITION BY year) AS mean_of_groups, mean_overall FROM years
