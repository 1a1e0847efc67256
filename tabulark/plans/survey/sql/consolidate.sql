SELECT record_id,
       household_id,
       survey_month,
       region_code,
       age_years,
       regexp_replace(
           TRY_CAST(regexp_extract(COLUMNS('answer_.'), '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DECIMAL(38, 12))::VARCHAR,
           '\.?0*$', ''
       ),
       CASE WHEN isfinite(sample_weight) THEN sample_weight END AS sample_weight
FROM {{stacked}}
