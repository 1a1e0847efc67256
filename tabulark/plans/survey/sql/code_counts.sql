WITH counts AS (
    SELECT survey_month, question, code, count(*) AS n
    FROM (UNPIVOT {{consolidate}} ON COLUMNS('answer_.') INTO NAME question VALUE code)
    GROUP BY ALL
)
SELECT *,
       100 * n / sum(n) OVER asked AS pct,
       count(*) OVER asked AS n_codes,
       row_number() OVER (asked ORDER BY n DESC, code::DECIMAL(38, 12)) AS place
FROM counts
WINDOW asked AS (PARTITION BY survey_month, question)
