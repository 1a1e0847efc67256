SELECT row_id, unnest([2022, 2023, 2024]) AS year, ra, fase, unnest([inde_2022, inde_2023, inde_2024]) AS score
FROM {{typed_panel}}
