WITH cells AS {{baseline_confusion}},
diagonal AS (
    SELECT actual AS class_name,
           n AS hits,
           sum(n) OVER (PARTITION BY actual)::BIGINT AS support,
           sum(n) OVER (PARTITION BY predicted) AS predictions
    FROM cells
    QUALIFY actual = predicted
), classes AS (
    SELECT class_name,
           support,
           hits / greatest(predictions, 1) AS precision,
           hits / greatest(support, 1) AS recall,
           2 * hits / (predictions + support) AS f_score,
           sum(hits) OVER () / sum(support) OVER () AS accuracy
    FROM diagonal
)
SELECT 'class' AS kind, * FROM classes
UNION ALL
SELECT 'macro', 'all', sum(support)::BIGINT, avg(precision), avg(recall), avg(f_score), accuracy
FROM classes GROUP BY accuracy
UNION ALL
SELECT 'weighted', 'all', sum(support)::BIGINT,
       weighted_avg(precision, support), weighted_avg(recall, support), weighted_avg(f_score, support), accuracy
FROM classes GROUP BY accuracy
