WITH gains AS (
    SELECT row_id, ra, fase,
           inde_2023 - inde_2022 AS change,
           avg(change) OVER (PARTITION BY fase) AS group_change,
           change - group_change AS value_added
    FROM {{typed_panel}}
    WHERE fase IS NOT NULL AND change IS NOT NULL
)
SELECT 'top' AS side, row_number() OVER (ORDER BY round(value_added, 9) DESC, row_id)::INT AS place, *
FROM gains QUALIFY place <= 10
UNION ALL
SELECT 'bottom', row_number() OVER (ORDER BY round(value_added, 9), row_id)::INT AS place, *
FROM gains QUALIFY place <= 10
