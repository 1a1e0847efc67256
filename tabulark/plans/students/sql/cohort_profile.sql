WITH long AS (
    SELECT inde_2023 AS score, unnest(['ida', 'ieg', 'ips', 'ipp']) AS indicator, unnest([ida, ieg, ips, ipp]) AS x
    FROM {{typed_panel}}
    WHERE inde_2023 + ida + ieg + ips + ipp IS NOT NULL
), placed AS (
    SELECT indicator,
           score,
           (x - min(x) OVER same) / coalesce(nullif(max(x) OVER same - min(x) OVER same, 0), 1) AS scaled,
           quantile_cont(score, 0.25) OVER same AS q1,
           quantile_cont(score, 0.75) OVER same AS q3
    FROM long
    WINDOW same AS (PARTITION BY indicator)
)
SELECT indicator,
       avg(scaled) FILTER (score <= q1 + 1e-12) AS mean_low,
       avg(scaled) FILTER (score >= q3 - 1e-12) AS mean_high,
       q1,
       q3,
       count(*) FILTER (score <= q1 + 1e-12) AS n_low,
       count(*) FILTER (score >= q3 - 1e-12) AS n_high
FROM placed
GROUP BY indicator, q1, q3
