WITH measured AS (
    SELECT obesity AS actual, weight / (height * height) AS bmi
    FROM health_records
    WHERE obesity IS NOT NULL AND isfinite(height) AND isfinite(weight) AND height > 0 AND weight > 0
), calls AS (
    SELECT actual,
           CASE WHEN bmi < 18.5 THEN 'Insufficient_Weight'
                WHEN bmi < 25 THEN 'Normal_Weight'
                WHEN bmi < 27.5 THEN 'Overweight_Level_I'
                WHEN bmi < 30 THEN 'Overweight_Level_II'
                WHEN bmi < 35 THEN 'Obesity_Type_I'
                WHEN bmi < 40 THEN 'Obesity_Type_II'
                ELSE 'Obesity_Type_III'
           END AS predicted,
           count(*) AS n
    FROM measured
    GROUP BY ALL
), classes AS (
    SELECT list_distinct(list(actual) || list(predicted)) AS names FROM calls
), cells AS (
    SELECT actual, unnest(names) AS predicted FROM (SELECT unnest(names) AS actual, names FROM classes)
)
SELECT actual, predicted, coalesce(n, 0) AS n FROM cells LEFT JOIN calls USING (actual, predicted)
