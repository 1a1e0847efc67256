WITH marked AS (
    SELECT *, if(row_number() OVER (PARTITION BY series_id ORDER BY call_date DESC) <= 30, 'test', 'train') AS own_split
    FROM {{persistence_calls}}
), counts AS (
    SELECT series_id,
           coalesce(own_split, 'pooled') AS split,
           count(*) FILTER (said_up AND was_up) AS tp,
           count(*) FILTER (said_up AND NOT was_up) AS fp,
           count(*) FILTER (NOT said_up AND was_up) AS fn,
           count(*) FILTER (NOT said_up AND NOT was_up) AS tn
    FROM marked
    GROUP BY GROUPING SETS ((series_id, own_split), (series_id))
)
SELECT *,
       (tp + tn) / (tp + fp + fn + tn) AS accuracy,
       tp / greatest(tp + fp, 1) AS precision,
       tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f_score
FROM counts
