WITH numbers AS (
    SELECT record_id,
           list_position(['Male', 'Female'], gender)::DOUBLE AS gender,
           CASE WHEN isfinite(age) THEN trunc(age) + 0 END AS age,
           CASE WHEN isfinite(height) THEN height END AS height,
           CASE WHEN isfinite(weight) THEN weight END AS weight,
           list_position(['no', 'yes'], family_history)::DOUBLE AS family_history,
           list_position(['no', 'yes'], favc)::DOUBLE AS favc,
           CASE WHEN isfinite(fcvc) THEN trunc(fcvc) + 0 END AS fcvc,
           CASE WHEN isfinite(ncp) THEN trunc(ncp) + 0 END AS ncp,
           list_position(['no', 'Sometimes', 'Frequently', 'Always'], caec)::DOUBLE AS caec,
           list_position(['no', 'yes'], smoke)::DOUBLE AS smoke,
           CASE WHEN isfinite(ch2o) THEN ch2o END AS ch2o,
           list_position(['no', 'yes'], scc)::DOUBLE AS scc,
           CASE WHEN isfinite(faf) THEN trunc(faf) + 0 END AS faf,
           CASE WHEN isfinite(tue) THEN trunc(tue) + 0 END AS tue,
           list_position(['no', 'Sometimes', 'Frequently', 'Always'], calc)::DOUBLE AS calc,
           list_position(['Walking', 'Bike', 'Public_Transportation', 'Motorbike', 'Automobile'], mtrans)::DOUBLE
               AS mtrans,
           list_position([
               'Insufficient_Weight', 'Normal_Weight', 'Overweight_Level_I', 'Overweight_Level_II',
               'Obesity_Type_I', 'Obesity_Type_II', 'Obesity_Type_III'
           ], obesity)::DOUBLE AS obesity
    FROM health_records
), twins AS (
    SELECT record_id,
           (COLUMNS('^([^r].*)$') - min(COLUMNS('^([^r].*)$')) OVER ())
               / coalesce(nullif(max(COLUMNS('^([^r].*)$')) OVER () - min(COLUMNS('^([^r].*)$')) OVER (), 0), 1)
               AS 'n_\1'
    FROM numbers
), printed AS (
    SELECT record_id, replace(printf('%.2f', COLUMNS('^(n_.*|age|height|weight|fcvc|ncp|ch2o|faf|tue)$')), '.', ',')
    FROM numbers JOIN twins USING (record_id)
)
SELECT printed.*, gender, family_history, favc, caec, smoke, scc, calc, mtrans, obesity
FROM printed JOIN health_records USING (record_id)
