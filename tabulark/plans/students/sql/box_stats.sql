WITH panel AS {{typed_panel}},
points AS (
    SELECT '22_23' AS chart, if(inde_2023 - inde_2022 <= -0.3::DOUBLE, 'declined', 'steady') AS side, ips AS x
    FROM panel
    UNION ALL
    SELECT '23_24', if(inde_2024 - inde_2023 <= -0.3::DOUBLE, 'declined', 'steady'), ips FROM panel
    UNION ALL
    SELECT 'ian', if(ian <= median(ian) OVER () + 1e-12, 'low', 'high'), ipp FROM panel WHERE ian + ipp IS NOT NULL
), boxes AS (
    SELECT chart, side, count(*) AS n, quantile_cont(x, 0.25) AS q1, median(x) AS q2, quantile_cont(x, 0.75) AS q3
    FROM points
    WHERE x IS NOT NULL
    GROUP BY chart, side
)
SELECT chart, side, n, q1, q2, q3, min(x) AS whisker_low, max(x) AS whisker_high, n - count(*) AS n_outliers
FROM boxes JOIN points USING (chart, side)
WHERE x BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9
GROUP BY chart, side, n, q1, q2, q3
