WITH records AS {{cleaned_records}},
fitted AS (FROM records WHERE obesity IS NOT NULL),
filled AS (SELECT *, weight / (height * height) AS bmi FROM {{filled_records}}),
numbers AS (
    SELECT record_id, obesity, unnest(range(7)) AS place, unnest([age, fcvc, ncp, ch2o, faf, tue, bmi]) AS x FROM filled
), moments AS (
    SELECT place, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS deviation
    FROM numbers WHERE obesity IS NOT NULL GROUP BY place
), texts AS (
    SELECT record_id, obesity, unnest(range(8)) AS place,
           unnest([gender, family_history, favc, caec, smoke, scc, calc, mtrans]) AS answer
    FROM filled
), known AS (
    SELECT DISTINCT place, answer AS category FROM texts WHERE obesity IS NOT NULL
), scaled AS (
    SELECT record_id, list((x - mean) / deviation ORDER BY place) AS standardized
    FROM numbers JOIN moments USING (place) GROUP BY record_id
), encoded AS (
    SELECT record_id, list((answer = category)::DOUBLE ORDER BY place, category) AS indicators
    FROM texts JOIN known USING (place) GROUP BY record_id
)
SELECT record_id, bmi, standardized || indicators || [height, weight] AS features
FROM filled JOIN scaled USING (record_id) JOIN encoded USING (record_id)
