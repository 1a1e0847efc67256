WITH records AS {{cleaned_records}}, fitted AS (FROM records)
FROM {{filled_records}}
