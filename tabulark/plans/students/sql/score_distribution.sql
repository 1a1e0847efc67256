WITH scores AS (
    SELECT inde_2024 AS score FROM {{typed_panel}} WHERE inde_2024 IS NOT NULL
), overall AS (
    SELECT if(min(score) = max(score), min(score) - 0.5, min(score)) AS low,
           if(min(score) = max(score), max(score) + 0.5, max(score)) AS high,
           avg(score) AS mean_score,
           stddev_samp(score) AS sd_score
    FROM scores
    HAVING count(*) > 0
), bins AS (
    SELECT bin_no::INT AS bin_no,
           low + (bin_no - 1) * ((high - low) / 20) AS lower_edge,
           if(bin_no = 20, high, low + bin_no * ((high - low) / 20)) AS upper_edge,
           mean_score,
           sd_score
    FROM (SELECT *, unnest(range(1, 21)) AS bin_no FROM overall)
)
SELECT bin_no, lower_edge, upper_edge, count(score) AS n, mean_score, sd_score
FROM bins LEFT JOIN scores ON score >= lower_edge AND (score < upper_edge OR bin_no = 20)
GROUP BY ALL
