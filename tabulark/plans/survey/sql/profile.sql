WITH interviews AS (
    SELECT * REPLACE (CASE WHEN isfinite(sample_weight) THEN sample_weight END AS sample_weight) FROM {{stacked}}
), types AS (
    UNPIVOT (SELECT typeof(first(COLUMNS(*))) FROM interviews)
    ON COLUMNS(*) INTO NAME column_name VALUE stored_type
), filled AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM interviews) ON COLUMNS(*) INTO NAME column_name VALUE n_filled
)
SELECT column_name,
       CASE stored_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(stored_type) END
           AS column_type,
       (SELECT count(*) FROM interviews) AS n_rows,
       n_filled
FROM types JOIN filled USING (column_name)
