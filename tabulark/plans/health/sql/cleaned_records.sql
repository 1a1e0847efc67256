SELECT record_id,
       nullif(trim(replace(gender, '"', ''), ' '), '') AS gender,
       CASE WHEN isfinite(age) THEN age END AS age,
       CASE WHEN isfinite(height) THEN nullif(height, 0) END AS height,
       CASE WHEN isfinite(weight) THEN weight END AS weight,
       nullif(trim(replace(family_history, '"', ''), ' '), '') AS family_history,
       nullif(trim(replace(favc, '"', ''), ' '), '') AS favc,
       CASE WHEN isfinite(fcvc) THEN fcvc END AS fcvc,
       CASE WHEN isfinite(ncp) THEN ncp END AS ncp,
       nullif(trim(replace(caec, '"', ''), ' '), '') AS caec,
       nullif(trim(replace(smoke, '"', ''), ' '), '') AS smoke,
       CASE WHEN isfinite(ch2o) THEN ch2o END AS ch2o,
       nullif(trim(replace(scc, '"', ''), ' '), '') AS scc,
       CASE WHEN isfinite(faf) THEN faf END AS faf,
       CASE WHEN isfinite(tue) THEN tue END AS tue,
       nullif(trim(replace(calc, '"', ''), ' '), '') AS calc,
       nullif(trim(replace(mtrans, '"', ''), ' '), '') AS mtrans,
       obesity
FROM health_records
