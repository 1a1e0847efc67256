SELECT record_id,
       obesity,
       (dense_rank() OVER (ORDER BY obesity) - 1)::INT AS class_no,
       count(*) OVER () / (count(DISTINCT obesity) OVER () * count(*) OVER (PARTITION BY obesity)) AS class_weight
FROM health_records
WHERE obesity IS NOT NULL
